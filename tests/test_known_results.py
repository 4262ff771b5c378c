"""Test that the pipeline reproduces published results, in order, from matching synthetic input."""

import csv
import random

from platterwatch.plans import flow, save

# Published April 2023 results for a real fleet: bursts, and top models and vaults by failures.
EXPECTED_BURSTS_CSV = """\
date,vault_id,count
2023-04-14,1120,4
2023-04-04,1113,3
2023-04-05,1032,3
2023-04-05,1093,3
2023-04-11,1040,3
2023-04-11,1090,3
2023-04-12,1113,3
2023-04-04,1066,2
2023-04-05,1010,2
2023-04-05,1014,2
2023-04-05,1041,2
2023-04-05,1044,2
2023-04-07,1033,2
2023-04-07,1133,2
2023-04-08,1124,2
2023-04-08,1400,2
2023-04-11,1036,2
2023-04-11,1092,2
2023-04-11,1093,2
2023-04-12,1096,2
2023-04-14,1124,2
2023-04-14,1128,2
2023-04-14,1161,2
2023-04-15,1113,2
2023-04-15,1118,2
2023-04-17,1053,2
2023-04-17,1066,2
2023-04-17,1113,2
2023-04-18,1033,2
2023-04-18,1113,2
2023-04-18,1118,2
2023-04-19,1091,2
2023-04-20,1113,2
2023-04-20,1132,2
2023-04-21,1127,2
"""
EXPECTED_MODELS_CSV = """\
model,failures_count
ST8000NM0055,50
HGST HUH721212ALN604,48
ST4000DM000,27
ST12000NM0008,25
ST8000DM002,22
TOSHIBA MG07ACA14TA,21
HGST HMS5C4040BLE640,10
HGST HUH721212ALE604,10
ST10000NM0086,10
ST12000NM001G,6
"""
EXPECTED_VAULTS_CSV = """\
vault_id,failures_count,list_of_models
1113,15,HGST HUH721212ALN604
1120,10,HGST HUH721212ALN604
1093,9,ST10000NM0086
1053,8,"ST8000NM0055,TOSHIBA MQ01ABF050M"
1118,8,HGST HUH721212ALN604
1032,7,ST8000DM002
1090,7,"ST8000NM0055,WDC WD5000LPVX,TOSHIBA MQ01ABF050"
1055,6,ST8000NM0055
1066,6,TOSHIBA MG07ACA14TA
1124,6,"HGST HUH721212ALN604,HGST HUH721212ALE604"
"""


def parse_csv(text):
    return list(csv.reader(text.splitlines()))


def export_and_read_records(spark, base_dir, failures, filename):
    """Run the pipeline on ``(date, model, vault)`` failures and return an exported CSV's rows."""
    rows = [
        (date, "S", model, flag, vault)
        for date, model, vault in failures
        for flag in (0, 1)
    ]
    header = ("date", "serial_number", "model", "failure", "vault_id")
    rows += [header] * 3
    random.Random(0).shuffle(rows)
    (base_dir / "in").mkdir()
    with open(base_dir / "in" / "delivery.csv", "w", newline="") as input_file:
        csv.writer(input_file).writerows([header, *rows])
    flow.run_pipeline(
        spark, f"{base_dir}/in", f"{base_dir}/data", f"{base_dir}/results"
    )
    save.export(spark, f"{base_dir}/results", str(base_dir))
    return parse_csv((base_dir / filename).read_text())


def test_bursts_match_published_results(spark, tmp_path):
    non_bursts = [("2023-04-01", "1120", "1"), ("2023-04-02", "1120", "5")]
    counts = parse_csv(EXPECTED_BURSTS_CSV)[1:] + non_bursts
    failures = [
        (f"{date}T00:00:00", "M", vault)
        for date, vault, n in counts
        for _ in range(int(n))
    ]
    assert export_and_read_records(
        spark, tmp_path, failures, "query_1.csv"
    ) == parse_csv(EXPECTED_BURSTS_CSV)


def test_top_models_match_published_results(spark, tmp_path):
    counts = [
        *parse_csv(EXPECTED_MODELS_CSV)[1:],
        ("TIED WITH THE TENTH", "6"),
        ("A RARE ONE", "5"),
    ]
    failures = [
        ("2023-04-01", model, "1") for model, n in counts for _ in range(int(n))
    ]
    assert export_and_read_records(spark, tmp_path, failures, "query_2.csv")[
        :11
    ] == parse_csv(EXPECTED_MODELS_CSV)


def test_top_vaults_match_published_results(spark, tmp_path):
    failures = [
        ("2023-04-01", models[i % len(models)], vault)
        for vault, n, models_csv in [
            *parse_csv(EXPECTED_VAULTS_CSV)[1:],
            ("1125", "6", "M"),
            ("999", "5", "M"),
        ]
        for models in [models_csv.split(",")]
        for i in range(int(n))
    ]
    expected = [
        [*row, ",".join(sorted(models_csv.split(",")))]
        for *row, models_csv in parse_csv(EXPECTED_VAULTS_CSV)
    ]
    assert (
        export_and_read_records(spark, tmp_path, failures, "query_2.csv")[11:]
        == expected
    )
