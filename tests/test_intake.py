"""Intake files and streams built by the tests: line validation, quarantine, first-delivery
rule, and stop/restart of the streaming jobs without loss or double counting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from creditlab.streaming import records as record_stream

HEADER = ("Loan_ID,Gender,Married,Dependents,Education,Self_Employed,ApplicantIncome,CoapplicantIncome,"
          "LoanAmount,Loan_Amount_Term,Credit_History,Property_Area,Loan_Status")

# Made-up intake lines for the test, with the usual defects.
PLAIN_FILE = [
    HEADER,
    "LP1,Male,Yes,0,Graduate,No,5000,0,128.0,360,1,Urban,Y",     # zero fraction is an integer
    "LP2, Male,,3+,Not Graduate,No,2000,1500.5,,360,,Rural,N",    # empty fields become null
    "LP3,Female,No,1,Graduate,No,5k,0,100,360,1,Urban,Y",         # malformed income
    "LP4,Female,No,1,Graduate,No,4000,0,n/a,360,1,Urban,Y",       # malformed amount
    "LP5,Female,No,1,Graduate,No,4000,0,100,360,1,Urban",         # a field too few
    "",
    "LP6,Male,Yes,2,Graduate,Yes,3000,0,100.5,360,1,Semiurban,Y",  # non-zero fraction
]
INDEXED_FILE = [
    "," + HEADER,
    "0,LP7,Male,Yes,0,Graduate,No,6000,0,150,360,1,Urban,N",
    "1,LP8,Male,Yes,0,Graduate,No,6000,0,150,360,1,Urban,N,extra",  # a field too many
]


def _write(spark, root, files: dict[str, list[str]], delivery: int | None = None):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    keys = ["file_name"] if delivery is None else ["delivery", "file_name"]
    if delivery is not None:
        df = df.withColumn("delivery", F.lit(delivery))
    (df.repartition(*keys).sortWithinPartitions(*keys, "line_no").select(*keys, "line")
     .write.mode("append").partitionBy(*keys).text(root))


RECORD_SCHEMA = ("record_id long, application_id long, submitted_at timestamp, ingested_at timestamp, "
                 "status string")


def _t(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def test_record_streams_restart_without_loss_or_double_counting(spark, tmp_path):
    landing = str(tmp_path / "landing")
    first = [
        (1, 10, _t(1), _t(1, 5), None),   # undecided at first
        (2, 11, _t(2), _t(2, 5), "N"),
        (2, 11, _t(2), _t(2, 5), "N"),    # repeated in the same batch
    ]
    second = [
        (3, 10, _t(1), _t(4), "Y"),       # correction: decision filled in
        (2, 11, _t(2), _t(2, 5), "N"),    # repeat arriving much later
        (4, 12, _t(3), _t(1, 1), "Y"),    # a late record from earlier on
        (5, 12, _t(3), _t(1, 0), "N"),    # older than record 4: not current
    ]
    reader = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{landing}/*")
    with pytest.raises(ValueError, match="RocksDB"):
        record_stream.start_record_dedupe(reader, str(tmp_path / "clean"), str(tmp_path / "c1"))
    spark.conf.set(record_stream.STATE_STORE, record_stream.ROCKSDB)
    spark.createDataFrame(first, RECORD_SCHEMA).write.parquet(f"{landing}/b1")

    def run_both():
        record_stream.start_record_dedupe(reader, str(tmp_path / "clean"), str(tmp_path / "c1")).awaitTermination()
        record_stream.start_daily_decisions(reader, str(tmp_path / "days"), str(tmp_path / "c2")).awaitTermination()

    run_both()
    spark.createDataFrame(second, RECORD_SCHEMA).write.parquet(f"{landing}/b2")
    run_both()
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert sorted(r.record_id for r in clean.collect()) == [1, 2, 3, 4, 5]
    days = {r.day: (r.n_applications, r.n_approved, r.n_rejected, r.n_other)
            for r in record_stream.read_daily_decisions(spark, str(tmp_path / "days")).collect()}
    assert days == {dt.date(2024, 3, 1): (1, 1, 0, 0), dt.date(2024, 3, 2): (1, 0, 1, 0),
                    dt.date(2024, 3, 3): (1, 1, 0, 0)}


def test_count_changes_need_no_python_call_per_application(spark, capsys):
    rows = [(1, 10, _t(1), _t(1, 5), "N"), (2, 10, _t(2), _t(1, 6), None), (2, 10, _t(2), _t(1, 6), None), (3, 11, _t(1), _t(1, 7), "Y")]
    changes = record_stream.current_changes(spark.createDataFrame(rows, RECORD_SCHEMA))
    first, second = ((dt.date(2024, 3, d) - dt.date(1970, 1, 1)).days for d in (1, 2))
    assert sorted(map(tuple, changes.collect())) == [(first, "approved", 1), (second, "other", 1)]
    changes.explain()
    assert "Pandas" not in capsys.readouterr().out


def test_read_csv_uses_the_declared_schema(spark, tmp_path):
    from creditlab.sources.tables import read_csv
    path = tmp_path / "apps.csv"
    # Made-up rows for the test; the blank header is an exported row index.
    path.write_text(",Loan_ID,LoanAmount\n0,LP1,128\n1,LP2,\n")
    typed = read_csv(spark, str(path), "_c0 int, Loan_ID string, LoanAmount int")
    assert [tuple(r) for r in typed.orderBy("_c0").collect()] == [(0, "LP1", 128), (1, "LP2", None)]
    inferred = read_csv(spark, str(path))
    assert inferred.columns == ["_c0", "Loan_ID", "LoanAmount"]
