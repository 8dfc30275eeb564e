"""CSV files of several layouts in one folder, each bound by its own header."""

import random

import pytest
from tabreg.plans.ingest import TYPED_COLUMNS, ingest_csv, ingest_hours_job
from tabreg.record import RAW_HEADER
from tests.conftest import as_multiset


def write(path, names, rows):
    quoted = lambda v: '"' + (v or "").replace('"', '""') + '"'
    path.write_text("".join(",".join(map(quoted, line)) + "\n" for line in [names, *rows]), encoding="utf-8")


def test_files_with_their_own_column_order_give_the_same_rows(spark, sf0001, tmp_path):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf0001}/rental_hours.parquet").collect()]
    rows = [r for r in rows if not any("\n" in (v or "") for v in r.values())]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_HEADER)).write.parquet(f"{tmp_path}/rental_hours.parquet")
    folder = tmp_path / "files"
    (folder / "more").mkdir(parents=True)
    r = random.Random(1)
    for i in range(6):
        part = rows[i::6]
        names = r.sample(RAW_HEADER, len(RAW_HEADER))
        shown = [n.upper() if i % 2 else n for n in names]
        write(folder / ("more" if i > 3 else "") / f"part {i}%20.csv", shown, [[row[n] for n in names] for row in part])
    undated = [n for n in RAW_HEADER if n != "dteday"]
    write(folder / "undated.csv", undated, [[row[n] for n in undated] for row in rows[:20]])
    (folder / "empty.csv").touch()

    got = [tuple(r) for r in ingest_csv(spark, str(folder)).collect()]
    want = [tuple(r) for r in ingest_hours_job(spark, str(tmp_path)).select(*TYPED_COLUMNS, "bad_fields").collect()]
    date = TYPED_COLUMNS.index("dteday")
    first = {row["instant"].strip(): None for row in rows[:20]}
    assert len(got) == len(want) + 20 and len(first) <= 20
    plain = lambda found: [tuple(v or None if isinstance(v, str) else v for v in r) for r in found]
    extra = [(*r[:date], None, *r[date + 1 :]) for r in plain(want)]
    left = as_multiset(plain(got))
    for r in as_multiset(plain(want)):
        left.remove(r)
    assert len(left) == 20 and set(left) <= set(as_multiset(extra))
