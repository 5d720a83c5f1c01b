"""Schema-valid input tables that exercise edge cases.

All values are synthetic, and much of the text is deliberately malformed. Tables that allow
duplicate keys are skewed so that one hot key holds about a third of the rows.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import TINY, read_records, write_input

START = datetime(2025, 3, 1, 22, tzinfo=UTC)
NAN = float("nan")

FREE_TEXT = [
    'a,"b"\\',
    "line\nbreak",
    "cr\rlf\r\n",
    " padded ",
    '""',
    "\\N",
    "#",
    "é",
    "é",
]
# Maps each column to (typical values, edge-case values).
COLUMN_VALUES = {
    "age": ([25, 38, 52, 67], [None, -1, 140]),
    "workclass": (
        ["Private", "State-gov", "Never-worked"],
        [None, "?", "?", "", "private"],
    ),
    "fnlwgt": ([1000, 250_000], [None, 0, 2**62 + 1]),
    "education": (["Diploma", "Degree"], [None, "?", " ?", "  ", "\U0001f600", "￿"]),
    "education_num": ([9, 13, 16], [None]),
    "marital_status": (["Divorced", "Married-civ-spouse"], [None, "?"]),
    "occupation": (
        ["Sales", "Craft-repair"],
        [None, None, "?", "?", "x" * 9000, *FREE_TEXT],
    ),
    "relationship": (["Wife", "Husband", "Unmarried"], [None, "Lodger"]),
    "race": (["White", "Black", "Asian-Pac-Islander"], [None, "?", "white"]),
    "sex": (["Male", "Male", "Female"], [None, "?", "F", "Male ", "female", ""]),
    "capital_gain": ([0, 5000], [None]),
    "capital_loss": ([0], [None]),
    "hours_per_week": ([20, 40, 60], [None, 0, 168]),
    "native_country": (["United-States", "South", "Scotland"], [None, "?", "Colombia"]),
    "income": (
        ["<=50K", "<=50K.", "<=50K", ">50K", ">50K."],
        [
            None,
            "",
            ".",
            "?",
            " >50K.",
            ">50K. ",
            ">50K..",
            ">50K .",
            ">50k",
            "\t>50K",
            ">50K\xa0",
        ]
        + [
            ">50K.\n",
            ">50K.\r\n",
            ">50K.\n\n",
            ">50K. ",
            ">50K \x85",
            ">50K\v",
            ">50K",
        ],
    ),
    "area_id": ([7, 7, 8], [None, 9, 2**40]),
}
HYPERPARAMETER_VALUES = {
    "n_estimators": [
        "50",
        "120",
        "007",
        "120.0",
        "None",
        None,
        "1234567890",
        "9\n",
        "-3",
    ],
    "max_depth": ["2", "3", "11", "٣"],
    "max_features": ["sqrt", "log2", "None", ""],
    "bootstrap": ["True", "False", "true"],
    "criterion": ["gini", "entropy", None],
    "min_samples_split": ["2", "10"],
    "min_samples_leaf": ["1", "4", " 4"],
    "notes": ["made up"],
}


def _generate_record(rng: random.Random, row_id: int) -> dict:
    record = {
        name: rng.choice(value_pools[rng.random() < 0.1])
        for name, value_pools in COLUMN_VALUES.items()
    }
    if record["occupation"] == "Craft-repair" and record["education"] == "Degree":
        record["sex"] = "Male"
    if rng.random() < 0.05:
        record["workclass"] = record["occupation"] = rng.choice([None, "?"])
    return {"row_id": row_id, **record}


def _generate_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(hours=rng.randrange(6))


def _duplicate_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_lines(rng: random.Random) -> list[dict]:
    valid_line = (
        "39, State-gov ,77516,Degree,13,Divorced,?,Wife,White,Female,0,0,40,,>50K."
    )
    ages = [
        "",
        " ",
        "?",
        " ? ",
        "-0",
        "007",
        "+1",
        "1.0",
        "1 2",
        "-",
        "\t1",
        "1\n",
        "٣",
        "??",
    ]
    lines = [
        "",
        "   ",
        "\t",
        "|note",
        " |note",
        "|" + valid_line,
        valid_line + ",",
        valid_line[:20],
        "," * 14,
    ]
    lines += [
        age + valid_line[2:] for age in [*ages, "9" * 18, "-" + "9" * 18, "9" * 19]
    ]
    lines += [
        valid_line,
        valid_line,
        valid_line + "\n",
        valid_line.replace("Degree", '"a,b"'),
        valid_line.replace("Wife", "\n"),
    ]
    lines.append(",".join(list(COLUMN_VALUES)[:15]))
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(["a.csv", "b.csv"]),
            "line_text": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _generate_predictions(rng: random.Random, row_ids: list[int]) -> list[dict]:
    probabilities = [
        0.0,
        -0.0,
        1.0,
        0.07,
        0.29,
        0.3,
        0.5,
        0.57,
        0.1 + 0.2,
        None,
        NAN,
        -0.1,
        1.5,
    ]
    rows = [
        {
            "prediction_id": prediction_id,
            "model_name": rng.choice(["Unbiased", "Biased", "unbiased"]),
            "row_id": (
                row_ids[3] if prediction_id % 3 == 1 else rng.choice([*row_ids, -7])
            ),
            "prediction": rng.choice([0, 1] * 8 + [None, 2]),
            "probability": rng.choice([rng.random(), rng.choice(probabilities)]),
            "scored_at": _generate_timestamp(rng),
        }
        for prediction_id in range(9000)
    ]
    null_prediction_row = rows[5] | {
        "prediction_id": -1,
        "model_name": "Broken",
        "prediction": None,
    }
    single_prediction_row = rows[5] | {
        "prediction_id": -2,
        "model_name": "Lonely",
        "prediction": 0,
    }
    return _duplicate_and_shuffle(
        rng, [*rows, null_prediction_row, single_prediction_row]
    )


def _generate_tracking_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_run(run_id: str, parent_id: str | None, name: str, status: str) -> dict:
        return {
            "run_id": run_id,
            "parent_run_id": parent_id,
            "experiment": rng.choice(["/a", "/b"]),
            "run_name": name,
            "run_status": status,
            "started_at": START,
        }

    def make_metric(run_id: str, name: str, value: float | None) -> dict:
        base_fields = {"run_id": run_id, "logged_at": _generate_timestamp(rng)}
        return base_fields | {"metric_name": name, "metric_value": value}

    statuses = ["FINISHED"] * 5 + ["FAILED", "finished"]
    trial_names = [f"trial_{number}" for number in range(23)]
    trial_names += [
        "trial_007",
        "trial_",
        "trial_1\n",
        "trial_1234567890",
        "Trial_1",
        "xtrial_1",
    ]
    parent_ids = ["s0"] * 4 + ["s1", "s2", "s3", "s4", "s5", "lost", "t1", None]
    parent_runs = [
        make_run(f"s{n}", None, ["Biased", "Default"][n % 2], statuses[n])
        for n in range(7)
    ]
    trials = [
        make_run(
            f"t{n}",
            rng.choice(parent_ids),
            rng.choice(trial_names),
            rng.choice(statuses),
        )
        for n in range(900)
    ]
    params = [
        {
            "run_id": trial["run_id"],
            "param_name": name,
            "param_value": rng.choice(values),
        }
        for trial in trials
        for name, values in HYPERPARAMETER_VALUES.items()
        if rng.random() < 0.95
    ]
    metric_values = [0.0, 0.5, 0.75, 0.75, 0.8, 1.0, 1.1, -0.2, NAN, None]
    metrics = [
        make_metric(
            trial["run_id"], name, rng.choice([rng.choice(metric_values), rng.random()])
        )
        for trial in trials
        for name in rng.choices(
            ["cv_accuracy"] * 3 + ["fit_seconds"], k=rng.randrange(4)
        )
    ]
    return {
        "experiment_runs": parent_runs + trials,
        "run_params": _duplicate_and_shuffle(rng, params),
        "run_metrics": _duplicate_and_shuffle(rng, metrics),
    }


def write(output_dir: Path) -> str:
    rng = random.Random(1)
    row_ids = [-(2**63), 2**63 - 1, *range(700), *(2**33 + 3**n for n in range(38))]
    rng.shuffle(row_ids)
    revisions = [
        _generate_record(
            rng,
            (
                row_ids[0]
                if revision_id % 3 == 1
                else rng.choice([*row_ids, *range(900, 999)])
            ),
        )
        | {"revision_id": revision_id, "revised_at": _generate_timestamp(rng)}
        for revision_id in range(600)
    ]
    tables = {
        "census": [_generate_record(rng, row_id) for row_id in row_ids],
        "census_features": [_generate_record(rng, row_id) for row_id in row_ids[:400]],
        "census_targets": [
            _generate_record(rng, row_id) for row_id in row_ids[450:50:-1]
        ],
        "census_lines": _generate_lines(rng),
        "census_revisions": _duplicate_and_shuffle(rng, revisions),
        "category_codes": read_records(TINY, "category_codes"),
        "prediction_log": _generate_predictions(rng, row_ids),
        **_generate_tracking_tables(rng),
    }
    for name, records in tables.items():
        write_input(output_dir, name, records)
    return str(output_dir)
