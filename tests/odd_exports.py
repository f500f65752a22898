"""Synthetic CSV exports for tests, many of them deliberately malformed."""

import gzip
import random

from lapsewise.schema import SALE_FIELDS

HEADER = ",".join(field.header for field in SALE_FIELDS)
RECORD = "2024-01-15,0042,Ñuble,007,30,F,2,120,100.5,1"

_NUMBERS = ["1", " 2.5 ", "-3e1", "+.5", "7.", "0.00005", "NA", ""]
_TEXTS = [
    "Sur",
    " Sur ",
    "Ñuble",
    "a,b",
    'say "hi"',
    "two\nlines",
    "\r\n\r\n",
    '"',
    "null",
    "Null",
]
_VALUES_BY_TYPE = {
    "timestamp_ntz": [
        "2024-02-29",
        " 2023-09-03 00:30:00 ",
        "2024-01-15T23:59:59",
        "#N/A",
    ],
    "string": _TEXTS,
}

EDGE_CASE_CONTENTS = [
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    HEADER.encode(),
    f"\r\n\n{HEADER}\n\n{RECORD}\r\n\r\n".encode(),
    f"{HEADER}\n{RECORD}".encode("utf-8-sig"),
    f"\ufeff{HEADER}\n{RECORD}".encode("utf-8-sig"),
    f"{HEADER}\n{RECORD}\n".replace(",", ";").encode(),
    f"{HEADER.removesuffix(',TICKETS')}\n{RECORD}\n".encode(),
    f"{HEADER}\n{RECORD}\n{RECORD},caf".encode() + b"\xe9",
    f"{HEADER}\n{RECORD}\n".encode("latin-1").replace(b"uble", b"\x80\x9f"),
    f'{HEADER}\n \n""\n,\n2024-01-15,1,Sur,short\n'.encode(),
    f"{HEADER}\n{RECORD}\n2023-02-29,1,Sur,,30,F,1,1,1,1\n".encode(),
    f"{HEADER}\n{RECORD}\n2024-01-15,1,Sur,7,1e999,F,1,99999999999999.99995,$9,1\n".encode(),
    f"{HEADER}\n{RECORD}\n{HEADER}\n{RECORD}\n".encode(),
    f'{HEADER}\n{RECORD},5" tape\n{RECORD},"a\nb"\n{RECORD},"never\nclosed\n{RECORD}\n'.encode(),
    f"{HEADER}\n{RECORD},".encode() + b'"' + b'long, ""quoted""\n' * 20_000 + b'"\n',
    f"{HEADER}\n{RECORD},".encode("utf-8-sig") + b"\xe9\n",
    f"{HEADER}\r\n{RECORD}\r".encode(),
    gzip.compress(f"{HEADER}\n{RECORD}\n".encode(), mtime=0),
    f'"a\n""b",{HEADER}\n"x"y"z,{RECORD},😀\n"""",{RECORD},""'.encode("utf-8-sig"),
]


def generate_random_export(rng: random.Random, num_records: int) -> bytes:
    """Generate a valid export with shuffled, unnormalized and extra headers in one of three encodings."""

    def format_field(text: str) -> str:
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    columns = [
        (field.header, _VALUES_BY_TYPE.get(field.type, _NUMBERS))
        for field in SALE_FIELDS
    ]
    columns += [("OBSERVACIÓN", _TEXTS), ("REGION", _TEXTS)]
    rng.shuffle(columns)
    rows = [[rng.choice([name, name.lower(), f"\t{name}\xa0"]) for name, _ in columns]]
    for _ in range(num_records):
        fields = [rng.choice(values) for _, values in columns] + ["surplus"]
        rows.append(fields[: rng.choice([0, 7, 12, 12, 12, 13])])
    line_end = rng.choice(["\n", "\r\n"])
    text = line_end.join(",".join(map(format_field, row)) for row in rows) + rng.choice(
        ["", line_end]
    )
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))


def generate_edge_case_exports() -> list[dict]:
    """Generate rows for the ``export_files`` table, including one file delivered twice."""
    rng = random.Random(2)
    contents = EDGE_CASE_CONTENTS + [generate_random_export(rng, 25) for _ in range(12)]
    return [
        {"file_id": index - 2, "file_name": "sales.csv", "content": content}
        for index, content in enumerate([*contents, contents[-1]])
    ]
