from __future__ import annotations

import re
from pathlib import Path

from tests.definitions import assert_matches_definition

ROOT = Path(__file__).resolve().parents[1]


def test_readme_examples_run(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.session.build_session", lambda: spark)
    code = "".join(
        re.findall(
            r"```python\n(.*?)```",
            (ROOT / "README.md").read_text(encoding="utf-8"),
            re.DOTALL,
        )
    )
    exec_globals = {}
    exec(
        code.replace("/data/live", str(tmp_path)).replace("/data/shop", small),
        exec_globals,
    )
    (streaming_query,) = spark.streams.active
    try:
        while streaming_query.lastProgress is None:
            streaming_query.awaitTermination(0.2)
    finally:
        streaming_query.stop()
    assert_matches_definition(exec_globals["job"].read(), small, "stream_sales_monthly")
