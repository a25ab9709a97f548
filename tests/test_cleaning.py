from decimal import Decimal

from staymill.operators.cleaning import CLEANED_CSV, clean_rows, select_final_winners
from staymill.operators.parsing import QUARANTINE, parse_rows
from staymill.plans.delivery_checks import check_column_domains
from staymill.plans.intake import clean_listings, repair_rejected_rows
from staymill.plans.loads import load_warehouse
from staymill.quality.raw_values import DOMAIN_VIOLATION_ROWS
from staymill.rules import MISSING_TOKENS, CleaningRules
from staymill.schema import CORE_FIELDS, RAW_LISTINGS
from staymill.sources.tables import read_table
from staymill.sources.warehouse import Warehouse
from staymill.streaming.jobs import stream_clean_listings
from tests.support.compare import assert_same_rows
from tests.support.plain_load import is_malformed
from tests.support.tables import make_raw_row, read_rows, to_dataframe

REJECTION_CASES = [
    ({}, None),
    *(({name: None}, "missing_field") for name in CORE_FIELDS),
    *(({"neighbourhood_cleansed": token}, "missing_field") for token in MISSING_TOKENS),
    *(
        ({"neighbourhood_cleansed": name}, None)
        for name in ("None", " ", "\U0001f3e0" * 100)
    ),
    ({"neighbourhood_cleansed": "x" * 101}, "malformed"),
    *(
        ({"room_type": room}, "bad_room_type")
        for room in ("Castle", "private room", "Private room ")
    ),
    *(({"minimum_nights": nights}, "zero_nights") for nights in ("0", "-0", "0.0")),
    *(({"minimum_nights": nights}, None) for nights in ("-1", "0.4", "2147483647.4")),
    *(({"minimum_nights": nights}, "malformed") for nights in ("abc", "2147483647.5")),
    *(({"review_scores_rating": rating}, None) for rating in ("1", "5.000")),
    *(
        ({"review_scores_rating": rating}, "rating_out_of_range")
        for rating in ("0", "0.996", "5.004", "100")
    ),
    ({"review_scores_rating": "4,7"}, "malformed"),
    ({"review_scores_rating": "4,7", "host_id": None}, "missing_field"),
]


def create_raw_df(spark, *row_overrides: dict):
    return to_dataframe(
        spark, RAW_LISTINGS, (make_raw_row(**overrides) for overrides in row_overrides)
    )


def test_rejection_reason_is_first_violated_rule(spark):
    parsed_df = parse_rows(
        create_raw_df(spark, *(overrides for overrides, _ in REJECTION_CASES))
    ).orderBy("line_id")
    actual = parsed_df.select("rejection", "is_valid").collect()
    assert actual == [
        (rejection, rejection is None) for _, rejection in REJECTION_CASES
    ]


def test_rounds_half_away_from_zero(spark):
    raw_values = [("29.5", "4.725"), ("-2.5", "1.005"), ("3.0", "4.995")]
    raw_df = create_raw_df(
        spark,
        *({"minimum_nights": n, "review_scores_rating": r} for n, r in raw_values)
    )
    cleaned_df = clean_rows(raw_df).select("minimum_nights", "review_scores_rating")
    assert_same_rows(
        cleaned_df, [(30, Decimal("4.73")), (-3, Decimal("1.01")), (3, Decimal("5.00"))]
    )


def test_deduplicates_per_load_on_unrounded_core_values(spark):
    raw_df = create_raw_df(
        spark,
        {"minimum_nights": "3"},
        {"minimum_nights": "3.0", "description": "other text"},
        {"minimum_nights": "3.1"},
        {"minimum_nights": "3", "load_no": 2},
    )
    assert_same_rows(clean_rows(raw_df).select("line_id"), [(1,), (3,), (4,)])


def test_reverted_value_is_deduplicated_within_a_load_but_not_across_loads(spark):
    within_load = ({"id": 1, "minimum_nights": nights} for nights in "121")
    across_loads = (
        {"id": 2, "minimum_nights": nights, "load_no": load_no}
        for load_no, nights in enumerate("121")
    )
    latest_df = select_final_winners(create_raw_df(spark, *within_load, *across_loads))
    assert_same_rows(latest_df.select("listing_id", "minimum_nights"), [(1, 2), (2, 1)])


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(
        room_types=("Castle",), missing_tokens=("?",), highest_rating=10
    )
    raw_df = create_raw_df(
        spark,
        {
            "room_type": "Castle",
            "review_scores_rating": "9.5",
            "neighbourhood_cleansed": "NA",
        },
        {"room_type": "Castle", "neighbourhood_cleansed": "?"},
        {},
    )
    assert_same_rows(clean_rows(raw_df, rules).select("line_id"), [(1,)])


def test_repairs_only_unambiguous_formatting_errors(spark, tables):
    row_overrides = [
        {
            "room_type": " private  ROOM",
            "minimum_nights": "3 Nights",
            "review_scores_rating": "4,725",
        },
        {"minimum_nights": "1 night"},
        {"minimum_nights": "1,000"},
        {"minimum_nights": "0 nights"},
        {"review_scores_rating": "5,5"},
        {"review_scores_rating": "4,7", "host_id": None},
        {"room_type": "Castle"},
        {},
    ]
    repaired_df = repair_rejected_rows(
        spark,
        tables(raw_listings=[make_raw_row(**overrides) for overrides in row_overrides]),
    )
    expected = [
        (1, "Private room", 3, 4.73, "room_type,minimum_nights,review_scores_rating"),
        (2, "Entire home/apt", 1, 4.5, "minimum_nights"),
    ]
    assert_same_rows(
        repaired_df.drop("load_no", "listing_id", "host_id", "neighbourhood_name"),
        expected,
    )


def test_job_writes_a_backup_and_quarantines_malformed_rows(
    spark, awkward_dir, warehouse_dir
):
    clean_listings(spark, awkward_dir, warehouse_dir=warehouse_dir)
    current_version = Warehouse(spark, warehouse_dir).current()

    assert_same_rows(
        current_version.read(CLEANED_CSV),
        clean_rows(read_table(spark, awkward_dir, RAW_LISTINGS)),
    )
    columns = (
        "line_id",
        "neighbourhood_cleansed",
        "minimum_nights",
        "review_scores_rating",
    )
    malformed_rows = filter(is_malformed, read_rows(awkward_dir, RAW_LISTINGS))
    expected = [[row[name] for name in columns] for row in malformed_rows]
    assert expected
    assert_same_rows(current_version.read(QUARANTINE).select(*columns), expected)


def test_jobs_sharing_quarantine_do_not_drop_or_duplicate_rows(
    spark, tables, warehouse_dir
):
    jobs = (clean_listings, load_warehouse, stream_clean_listings, clean_listings)
    for job, line_ids in zip(jobs, ([1], [1, 2], [2], [3])):
        rows = [
            make_raw_row(line_id=line_id, minimum_nights="abc") for line_id in line_ids
        ]
        job(spark, tables(raw_listings=rows), warehouse_dir=warehouse_dir)
        quarantined_df = Warehouse(spark, warehouse_dir).current().read(QUARANTINE)
        assert_same_rows(
            quarantined_df.select("line_id"), zip(range(1, max(line_ids) + 1))
        )


def test_rechecking_later_loads_preserves_earlier_domain_violations(
    spark, tables, warehouse_dir
):
    rows = [
        make_raw_row(minimum_nights="abc"),
        make_raw_row(load_no=2, review_scores_rating="100"),
        make_raw_row(load_no=2),
    ]
    data_dir = tables(raw_listings=rows)
    check_column_domains(spark, data_dir, warehouse_dir=warehouse_dir)
    rerun_df = check_column_domains(
        spark, data_dir, warehouse_dir=warehouse_dir, from_load=2
    )
    assert_same_rows(rerun_df, [(2, "review_scores_rating", 2, "too_large", "100")])
    violations_df = (
        Warehouse(spark, warehouse_dir).current().read(DOMAIN_VIOLATION_ROWS)
    )
    assert_same_rows(
        violations_df.select("line_id", "minimum_nights"), [(1, "abc"), (2, "2")]
    )
