"""The extra rows in these tests, including the email address, are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from importlib.resources import files

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpus import random_words, read_parquet_rows, with_conflicting_columns
from tillhouse.llm.queries import TOKENIZER, read_table
from tillhouse.llm.storing import materialize_to_parquet


def test_each_stage_processes_typical_and_edge_case_rows(spark, medium):
    source_df = read_table(spark, medium, "documents")
    clean_ids = {
        label["doc_id"]
        for label in read_parquet_rows(medium, "labels")
        if label["toxic"] == 0
    }
    toxic_ids = {
        label["doc_id"] for label in read_parquet_rows(medium, "labels")
    } - clean_ids
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
        *[(-3, "write to someone@example.com", "en", "src1", 28)] * 2,
        (-4, " ".join(random_words(random.Random(15), 50_000)), "en", "src1", None),
        (None, "no id", "en", "src1", 5),
    ]
    docs = with_conflicting_columns(
        source_df.union(make_df(spark, dict(source_df.dtypes), edge_case_rows)),
        "score row others spans kept copy_no",
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_parquet(stage(spark, docs, medium))
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert len(toxic_ids & set(id_counts["toxicity"])) <= 0.1 * len(toxic_ids)
    assert len(clean_ids - set(id_counts["toxicity"])) <= 0.01 * len(clean_ids)

    texts = [row.text for row in results["near_dedup"]]
    assert (
        len(set(texts)) == len(texts) < len({row.text for row in results["toxicity"]})
    )
    assert [id_counts["near_dedup"][doc_id] for doc_id in (-1, -2, -3, -4, None)] == [
        1
    ] * 5

    redacted_by_id = {row.doc_id: row for row in results["personal_data"]}
    assert id_counts["personal_data"] == id_counts["near_dedup"]
    assert (
        redacted_by_id[-3].text,
        redacted_by_id[-3].n_chars,
        redacted_by_id[-1].text,
    ) == ("write to [EMAIL]", 16, None)

    assert all(row == redacted_by_id[row.doc_id] for row in results["mixing"])
    assert max(id_counts["mixing"].values()) > 1 and len(id_counts["mixing"]) < len(
        redacted_by_id
    )

    assert (
        Counter(segment.doc_id for segment in results["packing"] if segment.start == 0)
        == id_counts["mixing"]
    )


def test_empty_corpus_produces_empty_output(spark, small, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, small, table).filter(lit(False)).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_readme_example_runs(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.session.build_session", lambda: spark)
    code = re.search(
        r"```python\n(.*?)```",
        files("tillhouse.llm").joinpath("README.md").read_text(),
        re.DOTALL,
    )[1]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    paths = {
        "/data/corpus": small,
        "/data/tokenizer.json": tokenizer_path,
        "/data/packed": str(tmp_path / "packed"),
    }
    exec(re.sub("|".join(paths), lambda match: paths[match[0]], code))
    assert (
        spark.read.parquet(paths["/data/packed"]).agg(F.max("length")).first()[0]
        == 2048
    )
