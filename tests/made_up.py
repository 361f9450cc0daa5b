"""Builders for small test tables. All reports, malformed lines and models here are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wreckoner.plans.feature_sets import FEATURE_SETS, WEATHER_FEATURES
from wreckoner.schema import REPORT_COLUMNS, ROAD_FLAGS

NAN = float("nan")
NOON = datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT, _INT, _LONG, _DOUBLE, _, _TIME = _ARROW_TYPES.values()
_REPORT_FIELDS = {
    name: _ARROW_TYPES[data_type] for name, data_type in REPORT_COLUMNS.items()
}
_SPLIT_FIELDS = {
    "feature_index": _INT,
    "left_categories_or_threshold": pa.list_(_DOUBLE),
    "num_categories": _INT,
}
_SCORE_COLUMNS = ("training_f1", "testing_f1", "training_accuracy", "testing_accuracy")

SCHEMAS = {
    "accidents": _REPORT_FIELDS,
    "accident_csv": {"file_name": _TEXT, "line_no": _LONG, "raw_line": _TEXT},
    "accident_feed": {
        "message_id": _LONG,
        "sent_at": _TIME,
        "received_at": _TIME,
        **_REPORT_FIELDS,
    },
    "saved_models": {
        "model_id": _LONG,
        "classifier": _TEXT,
        "feature_set": _TEXT,
        "saved_at": _TIME,
        "feature_names": pa.list_(_TEXT),
        "metadata": _TEXT,
    },
    "tree_nodes": {
        "model_id": _LONG,
        **dict.fromkeys(("tree_no", "node_no", "left_child", "right_child"), _INT),
        **dict.fromkeys(("prediction", "impurity", "gain"), _DOUBLE),
        "impurity_stats": pa.list_(_DOUBLE),
        "raw_count": _LONG,
        "split": pa.struct(_SPLIT_FIELDS),
    },
    "tree_listings": {"listing_id": _LONG, "line_no": _LONG, "raw_line": _TEXT},
    "grid_trials": {
        **dict.fromkeys(("trial_id", "run_id"), _LONG),
        **dict.fromkeys(("classifier", "feature_set"), _TEXT),
        **dict.fromkeys(
            ("grid_index", "max_depth", "min_instances", "boosting_rounds"), _INT
        ),
        "hidden_layers": pa.list_(_INT),
        **dict.fromkeys(("learning_rate", *_SCORE_COLUMNS), _DOUBLE),
        "finished_at": _TIME,
    },
    "trial_predictions": {
        "trial_id": _LONG,
        **dict.fromkeys(("accident_id", "split"), _TEXT),
        **dict.fromkeys(("label", "prediction"), _INT),
        "scored_at": _TIME,
    },
}

HEADER = "ID," + ",".join(name.title() for name in list(REPORT_COLUMNS)[1:])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Atomically append one Parquet file to each table, so streams never read a partial file."""
    for name, rows in tables.items():
        table_dir = Path(output_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / ".unfinished"
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), staging_path
        )
        staging_path.rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(output_dir)


def make_report(key: str | None, **overrides) -> dict:
    return {
        **dict.fromkeys(REPORT_COLUMNS),
        **dict.fromkeys(ROAD_FLAGS, False),
        **dict.fromkeys(
            ("start_lat", "start_lng", "distance_mi", *WEATHER_FEATURES), 1.0
        ),
        "id": key,
        "source": "A",
        "severity": 2,
        "start_time": NOON,
        "end_time": NOON + timedelta(minutes=30),
        "state": "XA",
        "sunrise_sunset": "Day",
        **overrides,
    }


def make_message(message_id: int, key: str | None, hour: int = 0, **overrides) -> dict:
    timestamps = {"sent_at": NOON + timedelta(hours=hour), "received_at": NOON}
    return {"message_id": message_id, **timestamps, **make_report(key, **overrides)}


def make_csv_line(**overrides: str) -> str:
    defaults = {
        name: "" if value is None else str(value)
        for name, value in make_report("R").items()
    }
    return ",".join({**defaults, **overrides}.values())


def make_line_records(lines: list[str | None], **key) -> list[dict]:
    return [
        {**key, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def model(model_id: int, feature_set: str = "all", **overrides) -> dict:
    return {
        "model_id": model_id,
        "classifier": "tree",
        "feature_set": feature_set,
        "saved_at": NOON,
        "feature_names": list(FEATURE_SETS[feature_set]),
        **overrides,
    }


def make_tree_nodes(
    tree_spec, model_id: int = 1, tree_no: int = 0, node_no: int = 0
) -> list[dict]:
    """Build node rows from a spec: a leaf's class counts, or (feature, split value, left, right)."""
    descendants = []
    children = (-1, -1)
    split = (-1, [], -1)
    if isinstance(tree_spec, list):
        counts = tree_spec
    else:
        feature, split_value, *subtrees = tree_spec
        left = make_tree_nodes(subtrees[0], model_id, tree_no, node_no + 1)
        right = make_tree_nodes(subtrees[1], model_id, tree_no, node_no + 1 + len(left))
        descendants = left + right
        children = (left[0]["node_no"], right[0]["node_no"])
        counts = [
            a + b for a, b in zip(left[0]["impurity_stats"], right[0]["impurity_stats"])
        ]
        split = (
            (feature, split_value, 4)
            if isinstance(split_value, list)
            else (feature, [split_value], -1)
        )
    node = {
        "model_id": model_id,
        "tree_no": tree_no,
        "node_no": node_no,
        "prediction": counts.index(max(counts)),
        "impurity": 1 - sum((count / sum(counts)) ** 2 for count in counts),
        "impurity_stats": counts,
        "raw_count": sum(counts),
        "gain": node_no % 7 / 100 if descendants else -1,
        "left_child": children[0],
        "right_child": children[1],
        "split": dict(zip(_SPLIT_FIELDS, split)),
    }
    return [node, *descendants]


def make_tree_listing(tree_spec, with_counts: bool = True) -> list[str]:
    if isinstance(tree_spec, list):
        counts = f": ({[float(count) for count in tree_spec]})" if with_counts else ""
        return [f"Predict: {tree_spec.index(max(tree_spec))}.0{counts}"]
    feature, split_value, left, right = tree_spec
    ops, value = ("<=", ">"), split_value
    if isinstance(split_value, list):
        ops = ("in", "not in")
        value = "{" + ",".join(f"{code}.0" for code in split_value) + "}"
    return [
        f"If (feature {feature} {ops[0]} {value})",
        *make_tree_listing(left, with_counts),
        f"Else (feature {feature} {ops[1]} {value})",
        *make_tree_listing(right, with_counts),
    ]


def random_tree_spec(
    rng: random.Random, features, depth: int, branch_probability: float = 0.7
):
    """Generate a random tree spec with exactly the given depth."""
    if depth == 0:
        return [
            rng.randint(0, 3),
            rng.randint(1, 3),
            rng.randint(0, 3),
            rng.randint(0, 3),
        ]
    feature_index = rng.randrange(len(features))
    is_categorical = features[feature_index].endswith("_id")
    split_value = (
        rng.sample(range(4), 2)
        if is_categorical
        else rng.choice([-2.5, 0.0, 0.5, 1.0, 30.0])
    )
    sibling_depth = rng.randrange(depth) if rng.random() < branch_probability else 0
    subtrees = [
        random_tree_spec(rng, features, d, branch_probability)
        for d in (depth - 1, sibling_depth)
    ]
    rng.shuffle(subtrees)
    return feature_index, split_value, *subtrees


def make_learnable_reports(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate reports whose severity depends on latitude, junction and 40 unordered states."""
    rng = random.Random(seed)
    reports = []
    for i in range(n_rows):
        lat = rng.uniform(25, 49)
        state = rng.randrange(40)
        junction = rng.random() < 0.15
        severity = 4 if junction else 3 if state % 3 == 0 else 1 if lat > 44 else 2
        reports.append(
            make_report(
                f"R-{i}",
                severity=severity if rng.random() < 0.95 else rng.randint(1, 4),
                source=rng.choice("ABC"),
                start_lat=lat,
                start_lng=rng.uniform(-120, -70),
                state=f"S{state}",
                junction=junction,
                temperature_f=rng.choice([None, NAN, *range(40)]),
            )
        )
    return reports


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "accidents": _make_edge_case_reports(rng),
        "accident_csv": _make_edge_case_csv_lines(),
        "accident_feed": _make_edge_case_messages(rng),
        **_make_edge_case_models(rng),
        **_make_edge_case_trials(rng),
    }


def _make_edge_case_reports(rng: random.Random) -> list[dict]:
    texts = [
        None,
        "",
        " ",
        " \t",
        "A  b\tC ",
        " Rain",
        "rain ",
        "É x\vy\fz\r\n",
        "w " * 9000,
    ]
    reports = []
    for i in range(240):
        start = rng.choice([NOON, datetime(1969, 12, 31, 23, 59, 59, 700_000)])
        seconds = rng.choice(
            [0, -61.5, 0.4, 1800, 2700, 1799.6, 3e6, rng.randrange(9000)]
        )
        reports.append(
            make_report(
                f"R-{i}",
                source=rng.choice(["A", "A", "a", "", "É"]),
                severity=rng.choice([0, 1, 2, 2, 2, 3, 3, 4, 9]),
                start_time=start,
                end_time=start + timedelta(seconds=seconds),
                start_lat=rng.choice([-0.25, 0.0, 0.5, rng.uniform(-3, 3)]),
                start_lng=rng.uniform(-3, 3),
                distance_mi=rng.choice([0.0, 0.01, 0.011, 7.0]),
                description=rng.choice(texts),
                weather_condition=rng.choice(texts[:7]),
                state=["XA", "XB", "～", "\U0001f6a7"][i % 4],
                sunrise_sunset=rng.choice(
                    ["Day", "Day", "Night", "Night", "Day ", None]
                ),
                junction=rng.random() < 0.3,
                **{
                    name: rng.choice([None, NAN, *range(-5, 35)])
                    for name in WEATHER_FEATURES
                },
            )
        )
    return [*reports, make_report("lone", source="only 3", severity=3)]


def _make_edge_case_csv_lines() -> list[dict]:
    long_quoted_field = '"' + 'x""' * 9000 + '"'
    descriptions = [
        '"a, ""b"""',
        'a "b""',
        '""',
        '"open',
        '"shut"x',
        "a,b",
        long_quoted_field,
    ]
    integers = [
        "+7",
        "007",
        " 7",
        "7.0",
        "2147483648",
        "-2147483648",
        "٧",
        '"3"',
        "seven",
    ]
    doubles = [
        "1.",
        ".5",
        "-1E+3",
        ".",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1 ",
    ]
    timestamps = [
        "2024-02-29 23:59:59.123456789",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01 00:00:00.",
        "2024-01-01 00:00:00.1234567890",
        "0000-01-01 00:00:00",
        "1582-10-10 00:00:00",
    ]
    lines = [
        *(
            HEADER,
            make_csv_line(),
            make_csv_line(),
            None,
            "",
            "   ",
            "\t",
            HEADER,
            make_csv_line() + ",",
        ),
        *(
            make_csv_line(id=key, severity="x", zipcode="00501")
            for key in ("", '""', " ")
        ),
        *(make_csv_line(description=text) for text in descriptions),
        *(make_csv_line(severity=text) for text in integers),
        *(make_csv_line(start_lat=text) for text in doubles),
        *(make_csv_line(start_time=text) for text in timestamps),
        *(
            make_csv_line(bump=text, stop="no")
            for text in ("tRUE", "yes", "1", "falſe")
        ),
        make_csv_line(astronomical_twilight='"'),
    ]
    return [
        *make_line_records(lines, file_name="b.csv"),
        *make_line_records(["", HEADER.replace("City", "Town")], file_name="a.csv"),
    ]


def _make_edge_case_messages(rng: random.Random) -> list[dict]:
    messages = [
        make_message(
            message_id,
            rng.choice(["R-1", "R-1", None, "r-1", f"R-{rng.randrange(230, 250)}"]),
            hour=rng.randrange(3),
            source=rng.choice(["A", "A", "A", "new", None]),
            severity=rng.choice([None, 0, 1, 2, 3, 4, 5]),
            state=rng.choice(["XA", "XB", "xa", None]),
            sunrise_sunset=rng.choice(["Day", "Night", "Night", " Day", None]),
            start_time=rng.choice([None, *[NOON] * 9]),
            bump=rng.choice([None, *[True, False] * 5]),
            wind_chill_f=rng.choice([None, NAN, 3.0]),
        )
        for message_id in rng.sample(range(1000), 120)
    ]
    return messages + messages[:40]


def _make_edge_case_models(rng: random.Random) -> dict[str, list[dict]]:
    base_metadata = {
        "uid": "made_up",
        "numFeatures": 25,
        "numclasses": 4,
        "paramMap": {"maxDepth": "9", "maxBins": 2**40, "numTrees": 2.5, "impurity": 1},
        "defaultParamMap": {
            "maxDepth": 5,
            "minInstancesPerNode": 1,
            "seed": -(2**63) + 1,
        },
    }
    text = json.dumps(base_metadata)
    metadata_cases = [
        text,
        f" {text}\n",
        text[:-1],
        None,
        "[{}]",
        text + "]",
        text + ',"a":1',
        "{}",
        "7",
    ]
    feature_sets = [
        "all",
        "all",
        "state_only",
        "location_source",
        "no_road",
        "all_with_state",
    ]
    models = [
        model(i, feature_sets[i % 6], metadata=metadata)
        for i, metadata in enumerate(metadata_cases)
    ]
    models[3]["feature_names"].reverse()
    models[5]["classifier"] = "forest"
    depths = [[0], [1], [4], [6], [30], [0, 1, 3, 5, 5], [2], [7], [0]]
    nodes, listings = [], []
    for model_row, tree_depths in zip(models, depths):
        lines = [
            (
                "RandomForestClassificationModel"
                if len(tree_depths) > 1
                else "DecisionTreeModel"
            )
        ]
        for tree_no, depth in enumerate(tree_depths):
            tree_spec = random_tree_spec(
                rng, model_row["feature_names"], depth, 0.05 if depth > 9 else 0.8
            )
            nodes += make_tree_nodes(tree_spec, model_row["model_id"], tree_no)
            lines += [f"Tree {tree_no} (weight 1.0):", " "] * (len(tree_depths) > 1)
            lines += [
                f"\t {line} \r"
                for line in make_tree_listing(tree_spec, tree_no % 2 == 0)
            ]
        listings += make_line_records(lines, listing_id=model_row["model_id"])
    rng.shuffle(nodes)
    rng.shuffle(listings)
    return {"saved_models": models, "tree_nodes": nodes, "tree_listings": listings}


def _make_edge_case_trials(rng: random.Random) -> dict[str, list[dict]]:
    trials = [
        {
            "trial_id": trial_id,
            "run_id": trial_id % 4,
            "classifier": rng.choice(
                ["tree", "tree", "forest", "boosted", "perceptron", "other"]
            ),
            "feature_set": rng.choice(
                ["all", "all", "no_road", "nox", "location_only", ' a|"b ', ""]
            ),
            "grid_index": rng.choice([0, 0, 1, 2, 11, 99]),
            "max_depth": rng.choice([None, 6]),
            "learning_rate": rng.choice([None, 0.1]),
            "hidden_layers": rng.choice([None, [10], [10, 20]]),
            **{
                name: rng.choice([None, NAN, 0.0, 0.5, 0.5, 1 / 3, 1e-5])
                for name in _SCORE_COLUMNS
            },
            **({"testing_f1": NAN} if trial_id % 4 == 3 else {}),
            "finished_at": NOON + timedelta(minutes=rng.randrange(99)),
        }
        for trial_id in range(300)
    ]
    predictions = [
        {
            "trial_id": trial_id,
            "accident_id": f"R-{accident_no}",
            "split": rng.choice(["train", "test", "test", "Test"]),
            "label": rng.choice([None, 1, 1, 2, 3]),
            "prediction": 1 if trial_id == 4 else rng.choice([None, 0, 1, 1, 2]),
            "scored_at": NOON + timedelta(hours=rng.choice([0, 11.9999, 12, 40])),
        }
        for trial_id in (0, 1, 4, 5, 8, 12, 2, 777)
        for accident_no in rng.sample(range(200, 260), 1 if trial_id == 2 else 45)
    ]
    return {
        "grid_trials": trials + trials[:60],
        "trial_predictions": predictions + predictions[::3],
    }
