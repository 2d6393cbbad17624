"""End-to-end tests of the bronze, silver and gold layers using synthetic CSV files."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from lendloom.catalog import get_all_jobs
from lendloom.cli import main
from lendloom.functions.parsing import parse_date
from lendloom.layouts import BRONZE_TABLES, DATE_COL, FEED_SCHEMAS, MEASURE_COLS
from lendloom.operators.categories import read_category_labels
from lendloom.plans import jobs
from lendloom.plans.gold import CODE_COLUMNS, GOLD_COLUMN_TYPES, GoldFit, read_gold
from lendloom.plans.incremental import build_silver_between
from lendloom.plans.refresh import Lake, refresh
from lendloom.plans.silver import build_silver, load_silver
from lendloom.quality.jobs import csv_quarantine, csv_schema_inference
from lendloom.sources.files import read_csv
from lendloom.sources.tables import Bronze, read_table
from lendloom.streaming.jobs import stream_bronze_landing
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    compute_expected,
    physical_plan,
    get_scanned_tables,
    create_session_with_conf,
    write_tables,
)

JANUARY = "2023-01-01"
FEBRUARY = "2023-02-01"
MARCH = "2023-03-01"

# Headers use mixed case, arbitrary order and an extra column, as a source system might.
SAMPLE_FEEDS = {
    "attributes": [
        "Customer_ID,Home.Town,Age,Occupation,snapshot_date",
        f"A,Ashby,30,Engineer,{JANUARY}",
        f"A,Ashby,30,Engineer,{JANUARY}",
        f"B,Brill,41_,____,{JANUARY}",
        f"C,Cole,-500,Nurse,{FEBRUARY}",
        f"D,Dent,50,,{FEBRUARY}",
        f"E,Eden,60,a_b,{FEBRUARY}",
    ],
    "financials": [
        "Customer_ID,snapshot_date,Annual_Income,Outstanding_Debt,Credit_Utilization_Ratio,"
        "Credit_History_Age,Type_of_Loan,Credit_Mix,Payment_of_Min_Amount,Payment_Behaviour,"
        "Num_Bank_Accounts,Monthly_Inhand_Salary,Num_Credit_Card,Interest_Rate,Num_of_Loan,"
        "Delay_from_due_date,Num_of_Delayed_Payment,Changed_Credit_Limit,Num_Credit_Inquiries,"
        "Total_EMI_per_month,Amount_invested_monthly,Monthly_Balance",
        f"A,{JANUARY},1000,500,20,2 Years and 6 Months,auto LOAN,Good,Yes,Low,-1",
        f'B,{JANUARY},900_,2,,10 Years and 0 Months,"Auto Loan, and Home Loan",_,No,High,3',
        f"C,{FEBRUARY},2000,,40,7 Years,Not Specified,Good,Yes,Low",
        f"D,{FEBRUARY},4000,1000,30,20 Years and 3 Months,,Bad,,High",
    ],
    "clickstream": [
        ",".join(["Customer_ID", "snapshot_date", *MEASURE_COLS]),
        f"A,{JANUARY},5,-5",
        f"B,{JANUARY},0,0",
        f"C,{FEBRUARY},7,",
        f"Z,{JANUARY},1,1",
    ],
    "loan_daily": [
        "Customer_ID,tenure,loan_amt,overdue_amt,balance,snapshot_date",
        f"A,10,100,0,100,{JANUARY}",
        f"A,10,150,10,90,{JANUARY}",
        f"B,10,100,0,100,{MARCH}",
        f"C,10,200,0,200,{JANUARY}",
        f"C,10,200,0,180,{FEBRUARY}",
    ],
}
EXPECTED_FEATURES = {
    "age_imputed": [30, 30, 30, 50, 60],
    "age_missing": [0, 1, 1, 0, 0],
    "debt_to_income": [0.5, 2e9, 0, 0.25, None],
    "loan_to_income": [0.25, None, 0.1, None, None],
    "has_loans": [1, 0, 1, 0, 0],
    "has_overdue": [1, 0, 0, 0, 0],
    "high_utilization": [0, 0, 0, 0, 0],
    "session_sum": [0, 0, 7, 0, 0],
    "no_clicks": [0, 1, 0, 1, 1],
    "days_since_first_loan": [0, -59, 31, None, None],
    "hist_bucket_idx": [1, 2, 0, 3, 0],
    "type_of_loan_clean_idx": [1, 2, 0, 0, 3],
    "credit_mix_idx": [0, 2, 0, 1, 3],
    "payment_of_min_amount_idx": [0, 1, 0, 2, 2],
    "payment_behaviour_idx": [1, 0, 1, 0, 2],
}


def write_sample_feeds(data_dir: Path, **overrides: list[str]) -> dict[str, str]:
    for feed, lines in (SAMPLE_FEEDS | overrides).items():
        (data_dir / f"{feed}.csv").write_text("\n".join(lines) + "\n")
    return {feed: str(data_dir / f"{feed}.csv") for feed in SAMPLE_FEEDS}


def list_date_partitions(lake: Lake) -> set[str]:
    return {
        path.name.partition("=")[2] for path in Path(lake.gold).glob("snapshot_date=*")
    }


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("book")
    paths = write_sample_feeds(root)
    options = [f"--{feed.replace('_', '-')}={path}" for feed, path in paths.items()]
    main(["refresh", *options, "--lake", str(root / "lake")])
    return Lake.under(str(root / "lake"))


@pytest.fixture(scope="module")
def stored_silver(spark, awkward_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    jobs.silver_feature_store(spark, awkward_dir, root)
    return Lake.under(root).silver


def test_gold_matches_expected_features(spark, lake):
    gold = read_gold(spark, lake.gold)
    assert gold.dtypes == list(GOLD_COLUMN_TYPES.items())
    actual = gold.orderBy("customer_id").toArrow().to_pydict()
    for name, values in EXPECTED_FEATURES.items():
        expected = [
            value if value is None else pytest.approx(value, rel=1e-9)
            for value in values
        ]
        assert actual[name] == expected, name


def test_silver_passes_extra_columns_through(spark, lake):
    silver = (
        spark.read.parquet(lake.silver).orderBy("customer_id").toArrow().to_pydict()
    )
    assert silver["Home.Town"] == ["Ashby", "Brill", "Cole", "Dent", "Eden"]
    assert silver["num_bank_accounts"] == [0, 3, None, None, None]
    assert "tenure" not in silver


def test_category_labels_are_stored_in_column_metadata(spark, lake):
    schema = read_gold(spark, lake.gold).schema
    assert {schema[name].metadata["ml_attr"]["type"] for name in CODE_COLUMNS} == {
        "nominal"
    }
    labels = schema["credit_mix_idx"].metadata["ml_attr"]["vals"]
    assert labels == ["Good", "Bad", "unknown", "__unknown"]


@pytest.mark.parametrize(
    "habits", [["x" * 5_000, "y"], [f"{n:060}" for n in range(20_000)]]
)
def test_all_labels_round_trip_through_stored_gold(spark, tmp_path, recwarn, habits):
    keys = [{"customer_id": str(n), DATE_COL: JANUARY} for n in range(len(habits))]
    financials = [
        key | {"payment_behaviour": behaviour} for key, behaviour in zip(keys, habits)
    ]
    tables = {"customer_attributes": keys, "customer_financials": financials}
    jobs.gold_feature_store(
        spark, write_tables(tmp_path / "data", tables), str(tmp_path)
    )
    gold = read_gold(spark, Lake.under(str(tmp_path)).gold)
    labels = dict(
        read_category_labels(gold, "payment_behaviour_idx")
        .select("code", "category")
        .collect()
    )
    codes = dict(gold.select("customer_id", "payment_behaviour_idx").collect())
    assert [labels[codes[key["customer_id"]]] for key in keys] == habits
    metadata_labels = (
        gold.schema["payment_behaviour_idx"].metadata["ml_attr"].get("vals")
    )
    warned = any("labelBytes" in str(warning.message) for warning in recwarn)
    assert warned == (len(habits) > 2) and metadata_labels == (
        None if warned else [*habits, "__unknown"]
    )


def test_saved_fit_reproduces_gold(spark, lake):
    rebuilt_df = GoldFit.load(spark, lake.fit).transform(
        load_silver(spark, lake.bronze)
    )
    assert_tables_equal(rebuilt_df, read_gold(spark, lake.gold))


def test_known_ages_only_excludes_missing_ages_from_median(spark, lake):
    fit = GoldFit.fit(spark.read.parquet(lake.silver), known_ages_only=True)
    assert fit.quantiles.value("age", 50) == 50


def test_date_range_read_prunes_partitions(spark, lake):
    february_df = read_gold(spark, lake.gold, date(2023, 1, 15), date(2023, 2, 1))
    assert sorted(row.customer_id for row in february_df.collect()) == ["C", "D", "E"]
    assert {Path(file).parent.name for file in february_df.inputFiles()} == {
        f"{DATE_COL}={FEBRUARY}"
    }
    assert february_df.dtypes == list(GOLD_COLUMN_TYPES.items())
    assert read_gold(spark, lake.gold, last=date(2023, 1, 31)).count() == 2
    assert read_gold(spark, lake.gold, first=date(2030, 1, 1)).count() == 0
    with pytest.raises(FileNotFoundError):
        read_gold(spark, f"{lake.gold}_elsewhere")


def test_jobs_run_from_the_command_line(spark, lake, tmp_path, capsys):
    main(["run", "loan_burden", lake.bronze, "--result", str(tmp_path / "burden")])
    assert spark.read.parquet(str(tmp_path / "burden")).count() == 5
    main(["list"])
    assert "gold_feature_store" in capsys.readouterr().out


def test_refresh_removes_stale_partitions(spark, tmp_path):
    session = create_session_with_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    lake = Lake.under(str(tmp_path / "lake"))
    header = SAMPLE_FEEDS["attributes"][0]
    refresh(session, write_sample_feeds(tmp_path), lake)
    assert list_date_partitions(lake) == {JANUARY, FEBRUARY}

    refresh(
        session,
        write_sample_feeds(tmp_path, attributes=[header, "007,Ashby,30,Cook,2023-1-5"]),
        lake,
    )
    assert list_date_partitions(lake) == {"__HIVE_DEFAULT_PARTITION__"}
    assert [tuple(row[:2]) for row in read_gold(session, lake.gold).collect()] == [
        ("007", None)
    ]

    assert (
        refresh(
            session, write_sample_feeds(tmp_path, attributes=[header]), lake
        ).count()
        == 0
    )
    assert read_gold(session, lake.gold).dtypes == list(GOLD_COLUMN_TYPES.items())


def test_silver_reports_conflicting_or_missing_column(spark, awkward_dir):
    bronze = Bronze.read(spark, awkward_dir)
    with pytest.raises(ValueError, match="'note'"):
        build_silver(bronze.map(lambda df: df.withColumn("note", lit(1))))
    with pytest.raises(ValueError, match="'age'"):
        build_silver(bronze._replace(attributes=bronze.attributes.drop("age")))


def test_silver_shuffles_each_wide_table_once(spark, sample_dir):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = physical_plan(load_silver(session, sample_dir))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?), \d", re.sub(r"#\d+", "", plan))
    # Attributes and loans shuffle by customer and by join key; financials and clicks only by join key.
    by_customer = "customer_id"
    by_join_key = "customer_id, snapshot_date"
    by_date = "snapshot_date"
    assert Counter(shuffle_keys) == {by_customer: 2, by_join_key: 4, by_date: 1}


def test_silver_skips_loan_scan_when_no_loan_columns_are_selected(spark, sample_dir):
    silver = load_silver(spark, sample_dir)
    assert "loan_daily" in get_scanned_tables(silver.select("first_loan_date"))
    assert "loan_daily" not in get_scanned_tables(silver.select("age"))


def test_silver_date_filter_is_pushed_down_to_scans(spark, sample_dir):
    session = create_session_with_conf(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    bronze = Bronze.read(session, sample_dir)
    september_df = build_silver_between(bronze, date(2024, 9, 1), date(2024, 9, 30))
    scans = [
        line for line in physical_plan(september_df).splitlines() if "FileScan" in line
    ]
    unbounded_scans = [
        scan for scan in scans if "LessThan(snapshot_date,2024-10-01)" not in scan
    ]
    # Only the first loan dates need the full history, and that scan reads just two columns.
    (first_loan_scan,) = unbounded_scans
    assert "loan_daily" in first_loan_scan and len(scans) > 4
    assert first_loan_scan.endswith("struct<customer_id:string,snapshot_date:string>")


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'i,d,s,day,id\n1,1.5,1_,2023-01-05,007\n2,2,"x, y"\n'
    )
    df = read_csv(spark, str(tmp_path / "a.csv"), known={"ID": "string"})
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "double",
        "string",
        "date",
        "string",
    ]
    assert sorted(map(tuple, df.collect()))[1] == (2, 2.0, "x, y", None, None)


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path):
    lines = generate_edge_case_tables()["feed_lines"]
    malformed_lines = [
        'K,2024-01-01,3,say "hi"',
        '"K,2024-01-01,3,x',
        'K,"2024-01-01"x,3,x',
    ]
    base_row = lines[-1] | {"file_id": 99, "feed": "attributes"}
    lines += [
        base_row | {"line_no": n, "line_text": text}
        for n, text in enumerate(malformed_lines, 2)
    ]
    data_dir = write_tables(tmp_path / "data", {"feed_lines": lines})
    output_dir = str(tmp_path / "out")
    for job in [csv_schema_inference, stream_bronze_landing]:
        assert_tables_equal(
            job(spark, data_dir), compute_expected(data_dir, job.__name__)
        )

    csv_quarantine(spark, data_dir, output_dir)
    quarantined_df = csv_quarantine(spark, data_dir, output_dir)
    assert_tables_equal(quarantined_df, compute_expected(data_dir, "csv_quarantine"))
    assert quarantined_df.filter("reason = 'broken_quoting'").count() == len(
        malformed_lines
    )
    record_counts = Counter(
        r["feed"] for r in lines if r["line_no"] > 1 and r["line_text"].strip()
    )
    for feed in FEED_SCHEMAS:
        accepted_df = read_table(spark, f"{output_dir}/bronze", BRONZE_TABLES[feed])
        assert (
            accepted_df.count() + quarantined_df.filter(col("feed") == feed).count()
            == record_counts[feed]
        )


def test_job_docs_match_docstrings():
    job_docs = (Path(__file__).parents[1] / "JOBS.md").read_text()
    for name, job in get_all_jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in job_docs
