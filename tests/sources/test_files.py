import pytest
from pyspark.sql import functions as F

from crewledger.sources.deliveries import column_values, explode_records, validate_files
from crewledger.sources.files import export, read_csv_with_header
from tests.support.results import as_multiset


def deliveries(spark, contents):
    return spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content string"
    )


def test_only_strict_csv_is_well_formed(either_spark):
    valid = [
        "",
        "a,b",
        "\N{BYTE ORDER MARK}a,b\r\n\r\n1,2\r\n",
        '\n"a",b\n"x,""y""",\n',
        f'a\n"{"x," * 200_000}"',
    ]
    # Intentionally malformed.
    malformed = [None, "a,a\n1,2", "a,b\n1", "a,b\n1,2,3"]
    malformed += ['a,b\n1,"2', 'a,b\n1,2"', 'a,b\n"1"x,2', 'a,b\n"1\n2",3', 'a",b']
    results = (
        validate_files(deliveries(either_spark, valid + malformed), {})
        .orderBy("file_id")
        .select("well_formed")
        .collect()
    )
    assert [row.well_formed for row in results] == [True] * len(valid) + [False] * len(
        malformed
    )


def test_explode_records_maps_columns_by_file_header_and_preserves_values(spark):
    files_df = deliveries(
        spark, ['a,b\n 1 ,"x, ""y"""\n"",\n', "extra,b,a\n0,2,3", "b\n4", "a,b"]
    )
    records_df = (
        explode_records(files_df, [], ["a", "b"]).orderBy("row_id").drop("row_id")
    )
    assert records_df.collect() == [
        (" 1 ", 'x, "y"'),
        (None, None),
        ("3", "2"),
        (None, "4"),
    ]


def test_large_file_is_parsed_in_parallel_and_validated_at_file_level(splitting_spark):
    keys = [str(i) for i in range(300)]
    files_df = deliveries(
        splitting_spark,
        ["\n".join(["key", *keys, last_key]) for last_key in ("0", "bad")],
    )
    checks = {"has_bad": F.array_contains(column_values("key"), "bad")}
    results_df = validate_files(files_df, checks, column_values("key")).select(
        "record_count", "repeats_key", "has_bad"
    )
    assert sorted(results_df.collect(), reverse=True) == [
        (301, True, False),
        (301, False, True),
    ]

    records = (
        explode_records(files_df.filter("file_id = 0"), [], ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [record.key for record in sorted(records)] == [*keys, "0"]
    assert len({record.task for record in records}) > 1


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        'a, "b"',
        '"',
        '""',
        "Ünï 岚",
        "two\nlines",
        "back\\slash\\",
        "#1",
        "NULL",
    ]
    texts += ["two\r\nlines", "two\rlines", "\t", "\n"]
    source_df = spark.createDataFrame(
        [(text, flag) for text in texts for flag in (True, None)],
        "text string, flag boolean",
    )
    export(source_df, str(tmp_path), ["csv"])
    loaded_df = read_csv_with_header(
        spark, str(tmp_path / "csv"), {"flag": "boolean", "text": "string"}
    )
    assert as_multiset(loaded_df) == as_multiset(source_df.select("flag", "text"))


def test_read_csv_raises_on_missing_column_or_type_mismatch(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text("flag\nperhaps\n")
    with pytest.raises(ValueError, match="lacks the columns text"):
        read_csv_with_header(spark, str(path), {"text": "string"})
    with pytest.raises(Exception, match="no boolean: perhaps"):
        read_csv_with_header(spark, str(path), {"flag": "boolean"}).collect()


def test_export_raises_on_existing_output_or_unsupported_format(spark, tmp_path):
    export(spark.range(1), str(tmp_path), ["json"])
    with pytest.raises(Exception, match="already exists"):
        export(spark.range(1), str(tmp_path), ["json"])
    with pytest.raises(ValueError, match="xlsx"):
        export(spark.range(1), str(tmp_path), ["xlsx"])
