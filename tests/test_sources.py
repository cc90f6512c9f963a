"""Tests for reading extracts and review files, using synthetic edge-case and malformed input."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.support import collect_rows, collect_sorted_rows, settings, write_file
from tillhouse.plans import loads
from tillhouse.plans.run import LoadRun
from tillhouse.schemas import CATEGORY_TRANSLATION, ORDER_REVIEWS, SELLERS
from tillhouse.sources import csv_files
from tillhouse.sources.extracts import Extracts, MalformedExtract
from tillhouse.sources.review_files import stage_review_files

UNQUOTED_FRAGMENTS = ["a", " ", "\\", "é", "📦", "#", "\t", "\rb"]
QUOTED_FRAGMENTS = [*UNQUOTED_FRAGMENTS, ",", '"', "\n", "\r\n", "\r"]
HEADER = "a,b,c,d,e,f,g\n"


@pytest.fixture(params=["whole files", "splits"])
def read_records(request, spark):
    """Yield the whole-file or split-based CSV record reader, the latter with input splits of only a few lines."""
    if request.param == "whole files":
        yield lambda folder: csv_files.read_small_file_records(spark.read, str(folder))
    else:
        small_split_conf = {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }

        def read_with_small_splits(folder):
            with settings(spark, small_split_conf):
                return csv_files.read_large_file_records(spark, str(folder))

        yield read_with_small_splits


def _generate_random_record(rng: random.Random) -> tuple[str, list[str | None]]:
    fields, values = [], []
    for _ in range(rng.choice([7, 7, 7, 7, 2, 6, 8])):
        quoted = rng.random() < 0.5
        value = "".join(
            rng.choices(
                QUOTED_FRAGMENTS if quoted else UNQUOTED_FRAGMENTS, k=rng.randint(0, 3)
            )
        )
        fields.append('"' + value.replace('"', '""') + '"' if quoted else value)
        values.append(value or None)
    return ",".join(fields), values


def test_random_csv_records_round_trip(read_records, tmp_path):
    rng = random.Random(8)
    expected_accepted = Counter()
    expected_rejected = Counter()
    for i, record_count in enumerate([200, 60, *range(9), *range(9)]):
        name, line_endings = f"part {i}+%é.csv", rng.choice(
            [["\n"], ["\r\n"], ["\n", "\r\n"]]
        )
        records = [_generate_random_record(rng) for _ in range(record_count)]
        separators = [
            "".join(rng.choices(line_endings, k=rng.choice([1, 1, 1, 3])))
            for _ in records
        ]
        text = rng.choice(["", *line_endings]) + "".join(
            line + sep for (line, _), sep in zip(records, separators)
        )
        (tmp_path / name).write_bytes(
            (text.rstrip("\r\n") if rng.random() < 0.3 else text).encode()
        )
        expected_accepted.update(
            (name, *values) for _, values in records[1:] if len(values) == 7
        )
        reasons = {
            line: f"too_{'few' if len(values) < 7 else 'many'}_fields"
            for line, values in records
        }
        expected_rejected.update(
            (name, line, reasons[line])
            for line, values in records[1:]
            if len(values) != 7
        )

    result = csv_files.validate_records(
        csv_files.with_fields(read_records(tmp_path)), ORDER_REVIEWS
    )
    assert Counter(collect_rows(result.accepted)) == expected_accepted
    assert Counter(collect_rows(result.rejected.drop("fields"))) == expected_rejected


def test_handles_mixed_line_endings_and_unbalanced_quotes(read_records, tmp_path):
    multiline_value = "x\n" * 900
    cases = {
        "crlf_header": ("a,b\r\n1,aa\n2,bb\r\n", [("1", "aa"), ("2", "bb")]),
        "lf_header": ("a,b\n1,10.00\r\n", [("1", "10.00")]),
        "quoted_crlf": ('a,b\r\n1,"one\r\ntwo"\r\n', [("1", "one\r\ntwo")]),
        "leading_cr": ("a,b\n\r1,x\n", [("\r1", "x")]),
        "quoted_cr": ('a,b\n1,"x\r"\n2,"\r"\r\n', [("1", "x\r"), ("2", "\r")]),
        "final_cr": ("\ufeffa,b\n1,x\r", [("1", "x\r")]),
        "late_header": ("\n" * 800 + '"a\n",b\n1,x', [("1", "x")]),
        "long_field": (
            f'a,b\n1,"{multiline_value}"\n2,y\n',
            [("1", multiline_value), ("2", "y")],
        ),
        "stray_quote": (
            'a,b\n1,12" wide\n2,"x\ny"\n3,z\n',
            [("1", '12" wide'), ("2", "x\ny"), ("3", "z")],
        ),
        "unclosed_quote": ('a,b\n1,"never\n2,y\n', [("1", '"never'), ("2", "y")]),
    }
    for name, (text, _) in cases.items():
        (tmp_path / name).write_bytes(text.encode())
    result = csv_files.validate_records(
        csv_files.with_fields(read_records(tmp_path)), CATEGORY_TRANSLATION
    )
    assert collect_sorted_rows(result.accepted) == sorted(
        (name, *row) for name, (_, rows) in cases.items() for row in rows
    )
    assert result.rejected.isEmpty()


def test_large_multiline_csv_is_split_across_partitions(spark, tmp_path, many_slices):
    rng = random.Random(5)
    values = [
        "".join(rng.choices(QUOTED_FRAGMENTS, k=rng.randint(0, 4))) or None
        for _ in range(20_000)
    ]
    rows = [*zip(values[::2], values[1::2]), (None, None), ('x"\n' * 20_000, "\r")]
    write_file(tmp_path / "raw_category_translation.csv", CATEGORY_TRANSLATION, rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        actual = collect_rows(
            Extracts(spark, tmp_path, "csv").read(CATEGORY_TRANSLATION),
            "*",
            "spark_partition_id()",
        )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert max(Counter(row[2] for row in actual).values()) < len(rows) / 3


def test_malformed_records_are_quarantined_and_counted_or_raise(
    spark, warehouse, tmp_path
):
    (tmp_path / "raw_sellers.csv").write_text(
        "a,b,c,d\ns1,1,alba,aa\ns2,2\n,,,\ns3,3,cora,cc,x\n"
    )
    extracts = Extracts(spark, tmp_path, "csv")
    run = LoadRun.start(warehouse)
    loads.load_bronze(run, extracts, [SELLERS])
    assert collect_sorted_rows(warehouse.read("bronze.sellers"), "seller_id") == [
        (None,),
        ("s1",),
    ]
    assert collect_sorted_rows(
        run.tables_done("load_bronze"), "row_count", "counters['rejected_rows']"
    ) == [(2, 2)]
    assert collect_sorted_rows(
        loads.records_report(warehouse, [SELLERS]),
        "outcome",
        "record_count",
        "text_length",
    ) == [
        ("loaded", 2, 9),
        ("too_few_fields", 1, 3),
        ("too_many_fields", 1, 10),
    ]

    strict_run = LoadRun.start(warehouse)
    with pytest.raises(MalformedExtract):
        loads.load_bronze(strict_run, extracts, [SELLERS], strict=True)
    assert (
        strict_run.audit().filter("error LIKE 'MalformedExtract: 2 records%'").count()
        == 2
    )
    with pytest.raises(Exception, match="too_few_fields in raw_sellers.csv"):
        extracts.read(SELLERS).filter("seller_state = 'aa'").count()


def test_review_files_are_staged_with_source_file_name(warehouse, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "bad.csv").write_text(HEADER + 'r1,o1,5,,"never closed\n')
    (folder / "good.csv").write_text(HEADER + "r2,o2,5,,fine,2018-01-01,2018-01-02\n")
    assert collect_sorted_rows(
        stage_review_files(warehouse, str(folder)), "file_name", "review_id"
    ) == [("good.csv", "r2")]
    assert collect_sorted_rows(
        warehouse.read("quarantine.review_files"), "file_name"
    ) == [("bad.csv",)]


def test_fingerprint_depends_only_on_requested_extracts(spark, tmp_path):
    extracts = Extracts(spark, tmp_path, "csv")
    fingerprints = [extracts.fingerprint([SELLERS])]
    for path, row_count in [
        ("raw_sellers.csv/a.csv", 1),
        ("raw_sellers.csv/a.csv", 2),
        ("raw_orders.csv", 1),
    ]:
        write_file(tmp_path / path, SELLERS, [("s1",)] * row_count)
        fingerprints.append(extracts.fingerprint([SELLERS]))
    assert (
        fingerprints[0] is None
        and fingerprints[1] != fingerprints[2] == fingerprints[3]
    )
