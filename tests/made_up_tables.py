"""Small survey tables for tests. All interviews, messages and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from earnscope.study.codebook import (
    ANSWER_COLUMN_TYPES,
    ANSWER_COLUMNS,
    IMPUTED_COLUMNS,
    LEVELS,
)

_ARROW_TYPES = {"int": pa.int32(), "double": pa.float64(), "string": pa.string()}
_ANSWER_FIELDS = {
    name: _ARROW_TYPES[dtype] for name, dtype in ANSWER_COLUMN_TYPES.items()
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SURVEY_FIELDS = {"row_id": pa.int64(), **_ANSWER_FIELDS}
SCHEMAS = {
    "survey_train": _SURVEY_FIELDS,
    "survey_test": _SURVEY_FIELDS,
    "survey_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int32(),
        "line_text": pa.string(),
    },
    "survey_feed": {
        "message_id": pa.int64(),
        "row_id": pa.int64(),
        "edited_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        **_ANSWER_FIELDS,
    },
    "fill_draws": {
        "row_id": pa.int64(),
        "imp": pa.int32(),
        "field": pa.string(),
        "num_value": pa.int32(),
        "text_value": pa.string(),
    },
    "job_texts": {"row_id": pa.int64(), "job_text": pa.string()},
}

EDGE_CASE_LABELS = [
    "",
    "NA",
    " Male",
    "female",
    "SALES ",
    'says "no", twice',
    "line\nbreak",
    "back\\slash\\",
    "it's ${env:HOME}",
    "\u212aelvin café",
    "\uffff",
    "\U0001f527",
    "x" * 3_000,
]
EDGE_CASE_INCOMES = [math.nan, math.inf, 0.0, -0.0, -5.0, 0.01, 1e5 / 3]
EDGE_CASE_LINES = [
    None,
    "",
    "  ",
    '"",' + ",".join(f'"{name}"' for name in ANSWER_COLUMNS),
    '"1",1974,1e+05, 33 ,"10","x, ""y""",+7,007,"a\\","NA","",NA',
    '2,"1974",.5,3000000000,1.0,plain text,-0,２,"é"," ",a b,""""',
    "2,x,NaN,1e2,,NA,NA,NA,NA,NA,NA,",
    "3,1,1e999,1_0,1d,NA,NA,NA,NA,NA,NA,NA",
    " 4 ,1,5.,1,1,NA,NA,NA,NA,NA,NA,NA",
    '5,1,1,1,1,"' + 'long, ""text"" ' * 5_000 + '",1,1,a,b,c,d',
    "9223372036854775808,1,1,1,1,a,1,1,a,b,c,d",
    "6.5,1,1,1,1,a,1,1,a,b,c,d",
    ",1,1,1,1,a,1,1,a,b,c,d",
    "7,1,1,1,1,a,1,1,a,b,c",
    "8,1,1,1,1,a,1,1,a,b,c,d,e",
    "9;1;1;1;1;a;1;1;a;b;c;d",
    '10,1,1,1,1,a"b,1,1,a,b,c,d',
    '11,1,1,1,1,"a"b,1,1,a,b,c,d',
    '12,1,1,1,1,a,1,1,a,b,c,"open',
]


def generate_interview(rng: random.Random, oddness: float = 0.0) -> dict:
    """Generate one respondent's answers.

    Log income is 0.4 lower for women, and widowed respondents are older. `oddness` controls
    the rate of nulls and edge-case values.
    """
    answers = {name: rng.choice(levels) for name, levels in LEVELS.items()}
    age = rng.randint(16, 55) + 30 * (answers["maritalcat"] == "Widowed")
    prestige = rng.randint(13, 45) + 3 * LEVELS["occrecode"].index(answers["occrecode"])
    log_income = (
        9
        + 0.03 * prestige
        - ((age - 50) / 30) ** 2
        - 0.4 * (answers["gender"] == "Female")
    )
    income = math.exp(rng.gauss(log_income, 0.3))
    answers.update(
        year=rng.choices([1974, 1990, 2018], [1, 30, 70])[0],
        realrinc=round(income, rng.choice([-3, 2])),
        age=age,
        occ10=rng.choices([10, 5005, 8000, 9997], [10, 20, 1, 1])[0],
        prestg10=prestige,
        childs=rng.randint(0, 8),
    )
    for name in ANSWER_COLUMNS:
        if rng.random() < oddness:
            answers[name] = None
        elif rng.random() < oddness and name in LEVELS:
            answers[name] = rng.choice(EDGE_CASE_LABELS)
    if rng.random() < 3 * oddness:
        answers["realrinc"] = rng.choice(EDGE_CASE_INCOMES)
    return answers


def survey(n_rows: int, seed: int, oddness: float = 0.0) -> list[dict]:
    """Generate interviews with non-contiguous row IDs, some of them negative."""
    rng = random.Random(seed)
    return [
        {"row_id": 7 * i - 40, **generate_interview(rng, oddness)}
        for i in range(n_rows)
    ]


def feed(n_messages: int, seed: int) -> list[dict]:
    """Generate shuffled messages with duplicates, tied and null edit times, and one hot key."""
    rng = random.Random(seed)
    start = datetime(2019, 1, 1, tzinfo=UTC)
    timestamps = [start + timedelta(hours=5 * i) for i in range(12)]
    messages = [
        {
            "message_id": message_id,
            "row_id": 2 if message_id % 3 == 0 else rng.randrange(n_messages // 2),
            "edited_at": rng.choice([None, *timestamps]),
            "received_at": rng.choice(timestamps),
            **generate_interview(rng, 0.04),
            "wrkstat": rng.choice(["Full-Time", "Full-Time", "Retired", None]),
        }
        for message_id in range(n_messages)
    ]
    messages += rng.choices(messages, k=n_messages // 5)
    rng.shuffle(messages)
    return messages


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the named table's schema."""
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all tables to `data_dir` with edge-case rows in each, and return its path."""
    rng = random.Random(0)
    train = survey(700, seed=1, oddness=0.04)
    draws = [
        {
            "row_id": row["row_id"] + (rng.random() < 0.05),
            "imp": imp,
            "field": field,
            "num_value": rng.choice([None, -3, -2, 0, 1, 2, 45, 99]),
            "text_value": rng.choice(
                [None, "a", "B", "\uffff", "\U0001f527", "Married"]
            ),
        }
        for row in train
        for field in (*IMPUTED_COLUMNS, "gender")
        if row[field] is None or rng.random() < 0.02
        for imp in rng.sample(range(8), rng.randrange(8))
    ]
    edge_case_texts = [None, "", "a", "e\u0301\t\n\U0001f527", "very long " * 900]
    texts = [
        {
            "row_id": row["row_id"],
            "job_text": rng.choice(
                [*edge_case_texts, *[f"works in {row['occrecode']}"] * 40]
            ),
        }
        for row in train
    ]
    lines = [
        {"line_id": i, "file_name": f"{i % 3}.csv", "line_no": i + 1, "line_text": text}
        for i, text in enumerate(EDGE_CASE_LINES * 2)
    ]
    return write_tables(
        data_dir,
        survey_train=train,
        survey_test=survey(300, seed=2, oddness=0.04),
        survey_lines=lines,
        survey_feed=feed(400, seed=3),
        fill_draws=draws + draws[::7],
        job_texts=texts + texts[::9],
    )
