import csv

import pytest

from crewledger.cli import main
from crewledger.plans.audits.sampling import employee_audit_sample

pytestmark = pytest.mark.usefixtures("spark")


def test_passes_options_to_job_and_exports_result(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    export_args = ["--output", str(tmp_path), "--formats", "csv"]
    main(
        [
            "employee_audit_sample",
            "--data-dir",
            data_dir,
            "--percent",
            "40",
            *export_args,
        ]
    )

    exported = [
        row
        for part in tmp_path.glob("csv/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(exported) == employee_audit_sample(spark, data_dir, percent=40).count()
    assert 15 <= max(int(row["bucket"]) for row in exported) < 40


def test_loads_master_list_by_file_name_and_publishes_it(spark, tmp_path, warehouse):
    path = tmp_path / "change_reasons.csv"
    path.write_text(
        "change_reason_sk,change_reason_name,description,is_active\nHIRING,Hiring,,true\n"
    )
    main(["load_lists", str(path), "--warehouse", warehouse.root])
    main(["publish", "--warehouse", warehouse.root])
    assert spark.table("gold.change_reasons").collect() == [
        ("HIRING", "Hiring", None, True)
    ]


def test_strict_mode_exits_with_message_when_data_tests_fail(tables):
    with pytest.raises(SystemExit, match="employee_id_not_null"):
        main(
            [
                "gold_schema_tests",
                "--strict",
                "--data-dir",
                tables(erp_roster=[{"position_id": "P1"}]),
            ]
        )
