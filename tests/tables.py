"""Helpers for building small test tables. All IDs, texts and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LINE_COLUMNS = {"line_id": pa.int64(), "file_name": _TEXT, "line": _TEXT}
COLUMNS = {
    "reviews": {
        "review_id": _TEXT,
        "user_id": _TEXT,
        "business_id": _TEXT,
        "stars": pa.float64(),
        "date": _TEXT,
        "text": _TEXT,
    },
    "businesses": {"business_id": _TEXT, "categories": _TEXT, "state": _TEXT},
    "interactions": {"user_id": _TEXT, "business_id": _TEXT},
    "watch_sets": {"set_id": pa.int64(), "business_ids": pa.list_(_TEXT)},
    "review_lines": _LINE_COLUMNS,
    "business_lines": _LINE_COLUMNS,
    "interaction_lines": _LINE_COLUMNS,
    "stopword_lines": {"line_id": pa.int64(), "line": _TEXT},
}


def append_rows(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name]))
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in COLUMNS:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(COLUMNS[table_name])
    )
    return [tuple(record.values()) for record in table.to_pylist()]


def to_landing_rows(lines: Iterable[str]) -> list[tuple]:
    """Convert raw lines to landing table rows of (line_id, file_name, line)."""
    return [
        (line_id, f"file-{line_id // 400}", line) for line_id, line in enumerate(lines)
    ]


def json_line(table_name: str, row: Sequence) -> str:
    return json.dumps(dict(zip(COLUMNS[table_name], row, strict=True)))


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


# IDs that break naive CSV handling, trimming, numeric ordering or UTF-16 ordering.
EDGE_CASE_IDS = [
    "",
    " ",
    "7",
    "07",
    " 7",
    "7 ",
    "100",
    "97",
    'q"',
    "user_id",
    "#x",
    "x\ny",
    "null",
    "～",
    "😀",
]
EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "2018-02-30",
    "03/04/2017",
    "2017-2018",
    "2018-1-2",
    "2019-05-06T07:08:09Z",
]
EDGE_CASE_STARS = [
    None,
    0.0,
    10.0,
    2.5,
    -1.0,
    float("nan"),
    float("inf"),
    float("-inf"),
]
EDGE_CASE_WORDS = [
    "Good.food",
    "THE",
    "the,",
    "a\tb",
    "x\ny",
    "n\u00a0b",
    "don't",
    "...",
    "",
    "É",
    "e\u0301",
    "😀",
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "Tea,Cafe",
    "Tea,  Cafe",
    "Food, Food",
    "food",
    "Food, ",
]
EDGE_CASE_STATES = [None, "nv", "NV ", "", "A/Z", "NULL"]
MALFORMED_JSON = [
    "",
    "   ",
    "plain text",
    "null",
    "[]",
    '"text"',
    "5",
    '{"user_id": "cut',
    "{} {}",
    "{}x",
]
MALFORMED_CSV = [
    "",
    "  ",
    "user_id,business_id",
    "user_id, business_id",
    "user_id",
    "1",
    "1,2,3",
    ",2",
    "1,",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate every table with hot keys and dirty data, dense enough to meet the default thresholds."""
    rng = random.Random(seed)
    businesses = [*EDGE_CASE_IDS, *(f"b{index}" for index in range(45))]
    users = [*EDGE_CASE_IDS, *(f"u{index}" for index in range(75))]

    def maybe_pick_edge_case(edge_cases: Sequence, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def make_interactions() -> list[tuple]:
        pairs = [(users[20], business) for business in businesses]
        pairs += [(user, businesses[3]) for user in users]
        pairs += [
            (user, business)
            for user in users[:36]
            for business in rng.sample(businesses[4:32], 9)
        ]
        pairs += [
            (user, business)
            for user in users[30:]
            for business in rng.sample(businesses, 3)
        ]
        pairs += [
            (user, business) for user in users[80:83] for business in businesses[50:59]
        ]
        pairs += [
            (user, business) for user in users[:28] for business in businesses[:2]
        ]
        pairs += [(None, businesses[3])] * 12 + [(users[0], None)] * 12 + [(None, None)]
        return pairs + rng.sample(pairs, 60)

    def make_review(index: int, user: str | None, business: str | None) -> tuple:
        year = rng.choice([2015, 2017, 2017, 2017, 2018, 2018, 2018, 2019])
        date = maybe_pick_edge_case(
            EDGE_CASE_DATES,
            f"{year}-0{rng.randint(1, 3)}-1{rng.randint(0, 2)} 10:00:00",
        )
        words = [
            maybe_pick_edge_case(EDGE_CASE_WORDS, f"w{rng.randint(0, 25)}")
            for _ in range(rng.choice([1, 3, 5, 20]))
        ]
        stars = maybe_pick_edge_case(EDGE_CASE_STARS, float(rng.randint(1, 5)))
        return (
            f"r{index}",
            user,
            business,
            stars,
            date,
            maybe_pick_edge_case([None, "", "?!"], " ".join(words)),
        )

    def make_business_rows() -> list[tuple]:
        rows = []
        for index, business in enumerate(
            [*businesses[:-3], *rng.sample(businesses, 12)]
        ):
            categories = ", ".join(
                rng.sample(["Food", "Bars", "Tea", "Gyms", "😀", "～"], 3)
            )
            state = "NV" if index < 32 else rng.choice(["NV", "AZ", *EDGE_CASE_STATES])
            rows.append(
                (
                    business,
                    maybe_pick_edge_case(EDGE_CASE_CATEGORIES, categories),
                    state,
                )
            )
        return rows + rows[:4]

    def make_dirty_landing_rows(table_name: str, rows: list[tuple]) -> list[tuple]:
        lines = list(MALFORMED_JSON)
        for row in rows:
            record = {"nested": {"date": "2018", "state": "NV"}} | dict(
                zip(COLUMNS[table_name], row, strict=True)
            )
            if record.get("stars") in EDGE_CASE_STARS[-3:]:
                record["stars"] = "5"
            if rng.random() < 0.15:
                record[rng.choice(list(record))] = rng.choice(
                    [None, 2018, True, ["Food"], {"a": 1}]
                )
            if rng.random() < 0.05:
                del record[rng.choice(list(record))]
            lines.append(json.dumps(record, ensure_ascii=rng.random() < 0.5))
        rng.shuffle(lines)
        return to_landing_rows(lines)

    reviews = [
        make_review(index, *pair) for index, pair in enumerate(make_interactions())
    ]
    # Two businesses co-occur in both years, with a different third business each year.
    for year, co_reviewed in {2017: businesses[5:8], 2018: businesses[6:9]}.items():
        visits = [(user, business) for user in users[40:48] for business in co_reviewed]
        reviews += [
            (f"{year}-{index}", *pair, 4.0, str(year), "w0")
            for index, pair in enumerate(visits)
        ]
    incoming_reviews = [
        make_review(rng.randrange(2 * len(reviews)), *pair)
        for pair in make_interactions()
    ] + reviews[:40]
    stored_businesses = make_business_rows()
    csv_lines = [
        f"{user},{business}"
        for user, business in make_interactions()
        if "\n" not in f"{user}{business}"
    ]
    watch_sets = [
        rng.choices([*businesses[:30], None, "unknown"], k=rng.randint(0, 5))
        for _ in range(80)
    ]
    return {
        "reviews": reviews + rng.sample(reviews, 30) + reviews[:1] * 40,
        "businesses": stored_businesses,
        "interactions": make_interactions(),
        "watch_sets": list(
            enumerate(
                [
                    *watch_sets,
                    None,
                    [None],
                    businesses,
                    [businesses[3]],
                    [businesses[3]],
                ]
            )
        ),
        "review_lines": make_dirty_landing_rows("reviews", incoming_reviews),
        "business_lines": make_dirty_landing_rows(
            "businesses", make_business_rows()[10:] + stored_businesses[4:8]
        ),
        "interaction_lines": to_landing_rows(
            csv_lines[:300] + MALFORMED_CSV + csv_lines[300:]
        ),
        "stopword_lines": list(
            enumerate(["the", "w1  w2 ", "", "W3", "w4,", "a\tb", "the"])
        ),
    }
