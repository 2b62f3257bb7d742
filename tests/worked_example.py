"""Sample input of ten orders and twelve lines whose expected results were calculated by hand."""

from __future__ import annotations

from pathlib import Path

from tests.builders import DAY
from tillhouse.schemas import BRONZE_LINES, BRONZE_ORDERS
from tillhouse.sources.lake import Lake

ORDERS = """\
order_id,order_ts,customer_id,region,payment_method,order_status,currency,ingestion_date
A1,2023-01-05 10:00:00,C1,North,Card,Completed,EUR,2026-01-12
A2,2023-01-31 23:59:59,C2,North,,Cancelled,EUR,2026-01-12
A3,2023-01-20 08:00:00,C3,North,Cash,Completed,EUR,2026-01-12
A4,2023-02-01 00:00:00,C1,,Wallet,Returned,EUR,2026-01-12
A1,2023-02-10 09:00:00,C9,West,Cash,Completed,EUR,2026-01-12
A5,2023-04-02 12:00:00,,South,Card,Completed,EUR,2026-01-12
A5,2023-04-03 12:00:00,C5,East,Card,Completed,EUR,2026-01-12
A6,2023-04-09 12:00:00,C6,West,Card,Completed,EUR,2026-01-12
,2023-01-07 12:00:00,C8,North,Card,Completed,EUR,2026-01-12
A7,,C7,South,Card,Completed,EUR,2026-01-12
"""

LINES = """\
order_id,line_id,product_id,quantity,unit_price,discount_pct,ingestion_date
A1,1,P1,2,10.00,0.10,2026-01-12
A1,2,P2,1,18.00,0.00,2026-01-12
A1,3,P5,,4.00,0.00,2026-01-12
A2,1,P3,1,100.00,0.75,2026-01-12
A3,1,P1,0,10.00,0.00,2026-01-12
A3,2,P1,-1,10.00,0.00,2026-01-12
A3,3,P1,1,0.00,0.00,2026-01-12
A4,1,P1,20,5.00,-0.10,2026-01-12
A4,2,P2,3,7.00,,2026-01-12
A5,1,P4,1,10.05,0.10,2026-01-12
A7,1,P1,1,10.00,0.00,2026-01-12
ORD-99999999,1,P1,1,10.00,0.00,2026-01-12
"""


def write_bronze_csv(lake: Lake, orders: str = ORDERS, lines: str = LINES) -> None:
    for table, csv_text in ((BRONZE_ORDERS, orders), (BRONZE_LINES, lines)):
        partition_dir = Path(lake.snapshots(table).folder(DAY))
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "delivery.csv").write_text(csv_text)
