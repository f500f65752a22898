"""Brute-force reference implementations used to verify the distributed ones."""

import codecs
import csv
import io
import itertools
import math
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from lapsewise.functions.parsing import MISSING_TOKENS
from lapsewise.schema import MONEY, SALE_FIELDS

STRPTIME_FORMATS = {
    "yyyy-MM-dd": "%Y-%m-%d",
    "dd/MM/yyyy": "%d/%m/%Y",
    "yyyyMMdd": "%Y%m%d",
}

Tree = Mapping[int, Mapping]


def decode(content: bytes) -> tuple[str, bool, str]:
    """Return the detected encoding, whether a BOM was present, and the decoded text."""
    try:
        content.decode("utf-8")
    except UnicodeDecodeError:
        return "ISO-8859-1", False, content.decode("latin-1")
    return "UTF-8", content.startswith(codecs.BOM_UTF8), content.decode("utf-8-sig")


def parse_csv_records(content: bytes) -> list[list[str]]:
    """Parse a file's non-empty records. A CR without LF is data, so it is masked from ``csv``."""
    csv.field_size_limit(2**30)
    text = re.sub("\r(?!\n)", "\ue000", decode(content)[2])
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [[field.replace("\ue000", "\r") for field in record] for record in records]


def parse_date(text: str, formats: Sequence[str]) -> tuple[datetime, str] | None:
    """Return the timestamp and its format, or None if no format round-trips the text exactly."""
    text = text.strip(" ")
    for date_fmt, time_fmt in itertools.product(
        formats, ["", " %H:%M:%S", "T%H:%M:%S"]
    ):
        try:
            parsed = datetime.strptime(text, STRPTIME_FORMATS[date_fmt] + time_fmt)
        except ValueError:
            continue
        if (
            parsed.strftime(
                STRPTIME_FORMATS[date_fmt].replace("%Y", f"{parsed.year:04d}")
                + time_fmt
            )
            == text
        ):
            return parsed, date_fmt
    return None


def parse_number(text: str, sql_type: str) -> float | Decimal | None:
    """Parse a number, returning None if it is malformed or out of range for ``sql_type``."""
    if re.search(r"[^0-9.eE+\- ]", text):
        return None
    try:
        number = float(text)
    except ValueError:
        return None
    if sql_type != MONEY:
        return number if math.isfinite(number) else None
    if abs(number) > 1e20:
        return None
    amount = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**14 else None


def parse_record(
    raw_values: Sequence[str | None], formats: Sequence[str]
) -> tuple[dict, dict]:
    """Return the ten typed sale fields and the raw text of any malformed ones."""
    typed, malformed = {}, {}
    for field, text in zip(SALE_FIELDS, raw_values, strict=True):
        if text is None or text in MISSING_TOKENS:
            typed[field.name] = None
            continue
        if field.type == "string":
            typed[field.name] = text
        elif field.type == "timestamp_ntz":
            typed[field.name] = (parse_date(text, formats) or [None])[0]
        else:
            typed[field.name] = parse_number(text, field.type)
        if typed[field.name] is None:
            malformed[field.name] = text
    return typed, malformed


def load_export(file: Mapping) -> tuple[dict, list[dict]]:
    """Return a file's load report row and the sales loaded from it."""
    header, *records = parse_csv_records(file["content"]) or [[]]
    columns = [name.strip().upper() for name in header]
    report = {"file_id": file["file_id"], "file_name": file["file_name"]}
    has_unclosed_quote = parse_csv_records(file["content"] + b"\nend")[-1] != ["end"]
    if has_unclosed_quote or any(field.header not in columns for field in SALE_FIELDS):
        counts = dict.fromkeys(["records", "bad_records", "dropped_records"])
        status = "unclosed_quote" if has_unclosed_quote else "missing_columns"
        return {**report, "status": status, **counts, "loaded_records": 0}, []

    positions = [columns.index(field.header) for field in SALE_FIELDS]
    padded = [record + [None] * len(columns) for record in records]
    rows = [
        parse_record([record[i] for i in positions], ["yyyy-MM-dd"])
        for record in padded
    ]
    well_formed = [typed for typed, malformed in rows if not malformed]
    valid_rows = [
        row for row in well_formed if None not in (row["sale_ts"], row["customer_id"])
    ]
    accepted = len(well_formed) == len(rows)
    sales = (
        [{"file_id": file["file_id"], **row} for row in valid_rows] if accepted else []
    )
    return {
        **report,
        "status": "accepted" if accepted else "bad_values",
        "records": len(rows),
        "bad_records": len(rows) - len(well_formed),
        "dropped_records": len(well_formed) - len(valid_rows),
        "loaded_records": len(sales),
    }, sales


def build_trees(nodes: Sequence[Mapping], model_name: str) -> list[Tree]:
    """Return a model's trees in order, each as a mapping from node number to node."""
    trees = defaultdict(dict)
    for node in nodes:
        if node["model"] == model_name:
            trees[node["tree_no"]][node["node_no"]] = node
    return [trees[tree_no] for tree_no in sorted(trees)]


def compute_expected_output(
    tree: Tree,
    values: Mapping[str, float],
    coalition: Collection[str],
    node_no: int = 0,
) -> float:
    """Return the tree's expected output given only the features in ``coalition``."""
    node = tree[node_no]
    if node["left_no"] == -1:
        return node["leaf_value"]
    left, right = node["left_no"], node["right_no"]
    if node["feature"] in coalition:
        child = left if values[node["feature"]] <= node["threshold"] else right
        return compute_expected_output(tree, values, coalition, child)
    weighted = (
        tree[child]["cover"] * compute_expected_output(tree, values, coalition, child)
        for child in (left, right)
    )
    return sum(weighted) / node["cover"]


def compute_shapley_values(
    trees: Sequence[Tree], values: Mapping[str, float]
) -> dict[str, float]:
    """Compute Shapley values of the summed trees by enumerating each tree's feature coalitions."""
    result = dict.fromkeys(values, 0.0)
    for tree in trees:
        features = {node["feature"] for node in tree.values() if node["left_no"] != -1}
        expected_outputs = {
            frozenset(coalition): compute_expected_output(tree, values, coalition)
            for size in range(len(features) + 1)
            for coalition in itertools.combinations(features, size)
        }
        for coalition, baseline in expected_outputs.items():
            for feature in features - coalition:
                normalizer = len(features) * math.comb(
                    len(features) - 1, len(coalition)
                )
                result[feature] += (
                    expected_outputs[coalition | {feature}] - baseline
                ) / normalizer
    return result


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


def log_loss(labels: Sequence[int], probabilities: Sequence[float]) -> float:
    """Return the mean negative log-likelihood of the labels."""
    losses = [
        -math.log(p if label else 1 - p) for label, p in zip(labels, probabilities)
    ]
    return sum(losses) / len(losses)
