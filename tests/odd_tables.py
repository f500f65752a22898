"""Small, randomly generated test tables with a high proportion of edge cases."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from lapsewise.schema import NUMERIC_FEATURES
from lapsewise.sources.tables import TABLES, table_path
from tests.odd_exports import generate_edge_case_exports
from tests.support import NOW, make_arrow_table, make_sale

NAN = float("nan")
HOUSE_CARD = "000"
EDGE_CASE_CARDS = [
    "007",
    "7",
    "7 ",
    " 7",
    "a",
    "A",
    "",
    "NA",
    'x,"y"',
    "two\nlines",
    "c\r\nr\r",
    "ñ\\",
]
REGIONS = [
    "Sur",
    "sur",
    "Sur ",
    "Ñuble",
    "Sta. Ana, `Alta`",
    'Zona "B"',
    "😀",
    "\uffee",
    "",
    None,
]
SEXES = ["F", "F", "M", "m", None]
SCORES = [0.0, -0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.9, 1.0, -1.0, 1.5, NAN, None]

# This midnight falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_MIDNIGHT = datetime(2023, 9, 3)
BOUNDARY_DAYS = [0, 89, 90, 91, 120, 121, 180, 181, 182, 270, 271, 360]

SAVED_FEATURES = [
    *(
        {"feature": name, "source_column": name, "level_value": ""}
        for name in NUMERIC_FEATURES
    ),
    *(
        {"feature": f"{column}_{level}", "source_column": column, "level_value": level}
        for column, level in [
            ("sex", "M"),
            ("sex", "m"),
            ("top_region", "Sur "),
            ("sex", "gone"),
        ]
    ),
]
THRESHOLDS = {
    "recency_days": [0, 30, 90, 91, 200],
    "tenure_days": [90, 180, 400],
    "total_tickets": [0, 1, 2, 5],
    "age": [0, 30, 45.5],
    "top_weekday": [0, 3],
    "spend_change": [-0.5, 0],
    "sex_M": [0.5],
    "sex_m": [0.5],
    "top_region_Sur ": [0.5],
}


def generate_random_sales(
    rng: random.Random, count: int, card_ids: list[str], end_ts: datetime
) -> list[dict]:
    """Generate skewed sales: about a third share one card, and many fall on or near a day boundary."""

    def random_timestamp() -> datetime | None:
        boundary_offset = timedelta(
            days=rng.choice(BOUNDARY_DAYS), microseconds=rng.choice([-1, 0, 1])
        )
        random_offset = timedelta(hours=rng.randrange(700 * 24))
        timestamps = [
            min(end_ts, end_ts - boundary_offset),
            end_ts - random_offset,
            DST_GAP_MIDNIGHT,
            None,
        ]
        return rng.choices(timestamps, [8, 10, 1, 1])[0]

    def random_amount() -> Decimal | None:
        fractional_amount = Decimal(rng.randrange(10**7)) / 10**4
        return rng.choice(
            [
                fractional_amount,
                fractional_amount,
                Decimal(10),
                Decimal(-10),
                Decimal(0),
                None,
            ]
        )

    return [
        {
            "sale_ts": random_timestamp(),
            "store_id": rng.choice(["0042", "42", "S1", "s1", "", None]),
            "region": rng.choice(REGIONS),
            "customer_id": rng.choices(
                [HOUSE_CARD, rng.choice(card_ids), None], [10, 19, 1]
            )[0],
            "age": rng.choice([30.0, 45.5, 0.0, -1.0, 999.0, NAN, None]),
            "sex": rng.choice(SEXES),
            "units": rng.choice([1.0, 2.5, -1.0, NAN, None]),
            "gross_amount": random_amount(),
            "net_amount": random_amount(),
            "tickets": rng.choice([1.0, 1.0, 2.0, 0.0, -1.0, NAN, None]),
        }
        for _ in range(count)
    ]


def generate_random_tree(
    rng: random.Random, model: str, tree_no: int, depth: int
) -> list[dict]:
    """Generate the nodes of an unbalanced tree. A path may split on the same feature repeatedly."""
    nodes = []
    node_ids = iter([0, *rng.sample(range(1, 5000), 4000)])

    def build_subtree(cover: float, remaining_depth: int) -> int:
        node = {
            "model": model,
            "tree_no": tree_no,
            "node_no": next(node_ids),
            "cover": cover,
        }
        if remaining_depth == 0:
            value = rng.uniform(-1, 1) if model == "boosted" else rng.random()
            node.update(
                left_no=-1,
                right_no=-1,
                feature="",
                threshold=0,
                leaf_value=value,
                gain=0,
            )
        else:
            feature = rng.choice(list(THRESHOLDS))
            left_fraction = rng.uniform(0.05, 0.95)
            left_depth, right_depth = rng.sample(
                [remaining_depth - 1, rng.randrange(min(remaining_depth, 4))], 2
            )
            node.update(
                left_no=build_subtree(cover * left_fraction, left_depth),
                right_no=build_subtree(cover * (1 - left_fraction), right_depth),
                feature=feature,
                threshold=rng.choice(THRESHOLDS[feature]),
                leaf_value=0,
                gain=rng.uniform(0.1, 50),
            )
        nodes.append(node)
        return node["node_no"]

    build_subtree(1000.0, depth)
    return nodes


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for the sales, export, score and model tables."""
    rng = random.Random(seed)
    card_ids = EDGE_CASE_CARDS + [f"card{index}" for index in range(140)]
    history = generate_random_sales(rng, 600, card_ids, NOW) + [
        make_sale("7", 0),
        make_sale(None, -300),
    ]
    history += rng.sample(history, 30)

    new_card_ids = [f"new{index}" for index in range(30)]
    batches = {
        -4: [make_sale(None, -400), make_sale("7", None)],
        2: generate_random_sales(
            rng, 60, card_ids + new_card_ids, NOW + timedelta(days=20)
        ),
        3: rng.sample(history, 20),
        9: generate_random_sales(
            rng, 60, card_ids + new_card_ids, NOW + timedelta(days=130)
        ),
    }
    new_sales = [
        {**row, "batch_no": batch_no}
        for batch_no, rows in batches.items()
        for row in rows
    ]

    scores = [
        {
            "run_id": rng.choice([5, 8, 30]),
            "scored_at": NOW - timedelta(days=rng.choice([89, 90, 180, 181, 270])),
            "customer_id": rng.choices(
                [HOUSE_CARD, rng.choice(card_ids), "?", None], [5, 9, 1, 1]
            )[0],
            "score": rng.choice([rng.choice(SCORES), rng.random()]),
        }
        for _ in range(700)
    ]
    duplicate_row = {"scored_at": NOW, "customer_id": "7", "score": 0.3}
    scores += [{**duplicate_row, "run_id": 8}] * 120
    scores += [{**duplicate_row, "run_id": 6}] * 3 + [
        {**duplicate_row, "run_id": 7, "score": NAN}
    ]

    nodes = [
        node
        for model in ("boosted", "forest")
        for tree_no, depth in enumerate([3, 0, 1, 6, 2, 15, 4])
        for node in generate_random_tree(rng, model, tree_no, depth)
    ]
    return {
        "card_sales": [{**row, "seq": seq} for seq, row in enumerate(history)],
        "new_card_sales": [
            {**row, "seq": 600 + seq} for seq, row in enumerate(new_sales)
        ],
        "export_files": generate_edge_case_exports(),
        "outside_scores": scores,
        "tree_nodes": rng.sample(nodes, len(nodes)),
        "model_features": SAVED_FEATURES,
    }


def make_invalid_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with all but the model tables empty or invalid."""
    return generate_edge_case_tables() | {
        "card_sales": [make_sale(None, 1, seq=1), make_sale("7", None, seq=2)],
        "new_card_sales": [make_sale(None, 0, seq=3, batch_no=1)],
        "export_files": [],
        "large_export_blocks": [],
        "outside_scores": [],
    }


def write_parquet_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``output_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLES[name]), table_path(str(output_dir), name)
        )
    return str(output_dir)
