"""Deliberately dirty and malformed synthetic test data, generated from fixed seeds."""

import random
from datetime import timedelta

from tests.made_up import ACUTE, NOON, file_path
from wardlens.datasets import (
    COUNT_COLUMNS,
    DATASETS,
    HOSPITALS,
    SPENDING,
    SURVEYS,
    Dataset,
)
from wardlens.functions.ratings import BETTER_THAN_NATION, WORSE_THAN_NATION

# The one-digit month sorts after October because dates are compared as strings.
DATES = ["2023-10-01", "2024-01-01", "2024-10-01", "2024-4-01", "2025-01-01"]
HOSPITAL_COUNT = 40
EDGE_CASE_IDS = [None, "", " \t", "7", "\xa0000012\u3000", "1234567", "01F", "é1"]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "Not Available",
        "1,234",
        "12%",
        "1d",
        "1f",
        "NAN",
        "inf",
        "0x1p3",
        "1e999",
    ),
    *(
        "<11",
        "\xa03",
        "٣",
        "4.",
        ".5",
        " 3 ",
        "+3",
        "3e0",
        "-0",
        "\t2\n",
        "3.5",
        "6",
        "250",
    ),
]
TEXT_VALUES_BY_COLUMN = {
    "facility_name": [
        "ST ÉLAN'S 3RD",
        "st. élan's 3rd",
        "ST ELANS 3D",
        " O-NEIL\xa0",
        "--",
        "",
    ],
    "city_town": ["ASHBY", " ashby", "ÜLM", "Not Available", ""],
    "state": ["UT", " ut", "CO", "Not Available"],
    "hospital_type": [
        ACUTE,
        ACUTE,
        "Childrens",
        "Rural",
        "Not Available",
        " Not Available",
    ],
    "hospital_ownership": [
        "Tribal",
        "TRIBAL",
        ' Trust "A", B ',
        "two\nlines",
        "back\\slash",
        "",
    ],
    "emergency_services": ["Yes", "YES ", "no", "Not Available"],
    "zip_code": ["00501", " 501"],
    "county_parish": ["LOW  MOOR", "d'arcy"],
    "footnote": ["1", '😀 long, "quoted"\r\ntext ' * 40],
    "compared_to_national": [
        *[WORSE_THAN_NATION] * 8,
        *(
            BETTER_THAN_NATION,
            f" {BETTER_THAN_NATION}\xa0",
            WORSE_THAN_NATION.upper(),
            "Same",
        ),
    ],
}
MEASURES = ["M_1", "M_2", "m_1 "]
STAR_MEASURES = [
    "H_STAR_RATING",
    "h_star_rating",
    "H_TIDY_STARS",
    "H_START_TOP",
    "H_TIDY_TOP",
]

EDGE_CASE_FILES = [
    "",
    "\n\r\n",
    "Facility ID,Measure ID,Score",
    '"Facility ID,Score\n1,2\n',
    'Facility ID,Score\n1,2,3\n4\n5,"cut',
    "Facility ID,Score\r\n1,2\r\n\r\n3,4,\r\n",
    'Score, FACILITY ID ,Measure ID\n"N/A",1,M\nNone\n"a ""b"",\r\nc",\\,é\n \n,,\n""\n',
    'Score,score,SCORE,Score.1\n1,2,3,4\n9223372036854775808,1e3,a"b,"c"d\n',
    "Period/Months,,Snapshot Date,a.b,`c`,source_row\n1,2,3,4,5,6\nx\ry\n",
]
NONSTANDARD_PATHS = [
    "north/hospitals_2024/hospitals_01_2024_old/{}",
    "north/hospitals_2024/hospitals_01_2024/backup/{}",
    "north/hospitals_2024/hospitals_02_2024/{}.bak",
    "north/hospitals_2024/Hospitals_03_2024/{}",
    "north/hospitals_2024/{}",
    "north/hospitals_01_2024/deep/hospitals_a b_c=%/{}",
    "hospitals__/{}",
    "{}",
]


def bronze() -> dict[Dataset, list[dict]]:
    """Generate rows for the seven bronze tables."""
    rng = random.Random(1)
    return {
        dataset: _generate_rows(rng, dataset, HOSPITAL_COUNT) for dataset in DATASETS
    }


def deliveries() -> list[tuple[str, str, int]]:
    """Generate files covering schema drift, malformed CSV, redeliveries and nonstandard paths."""
    rng = random.Random(2)
    files = []
    for sender in ("north", "south"):
        for dataset in DATASETS:
            rows = _generate_rows(rng, dataset, 6)
            for date in DATES[-4:]:
                path = file_path(
                    dataset, "hospitals_{1}_{0}".format(*date.split("-")), sender
                )
                snapshot_rows = [row for row in rows if row["snapshot_date"] == date]
                files.append((path, _generate_csv(rng, dataset, snapshot_rows), 0))
    for index, text in enumerate(EDGE_CASE_FILES):
        files.append((file_path(SPENDING, sender=f"once{index}"), text, 0))
        for minutes in (-1, 0, 1):
            path = file_path(
                SPENDING, f"hospitals_0{minutes + 2}_2024", f"twice{index}"
            )
            files += [
                (path, "Facility ID,Measure ID,Score\n1,M,1\n", 0),
                (path, text, minutes),
            ]
    nonstandard_paths = [path.format(SPENDING.file_name) for path in NONSTANDARD_PATHS]
    return files + [
        (path, "Facility ID,Measure ID,Score\n2,M,2", 0) for path in nonstandard_paths
    ]


def generate_deliveries_and_corrections() -> tuple[list[tuple], list[tuple]]:
    """Generate deliveries and corrections that reuse their file IDs and often their timestamps."""
    rng, files = random.Random(0), deliveries()
    corrections = []
    for path, _, minutes in files[:20] + rng.choices(files, k=60):
        name = path.rpartition("/")[2]
        lines = rng.choice(
            [text for source, text, _ in files if source.endswith(name)]
        ).split("\n")
        text = "\n".join(lines[: rng.randint(1, len(lines))] + lines[1:3])
        corrections.append((path, text, minutes + rng.choice([-1, 0, 0, 5])))
    return files, corrections


def _generate_rows(
    rng: random.Random, dataset: Dataset, hospital_count: int
) -> list[dict]:
    measures = {HOSPITALS: [None], SURVEYS: STAR_MEASURES}.get(dataset, MEASURES)
    ids = [*(f"{number:06}" for number in range(1, hospital_count + 1)), *EDGE_CASE_IDS]
    keys = [
        (hospital, date, measure)
        for hospital in ids
        for date in DATES
        for measure in measures
    ]
    keys = [key for key in keys for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))]
    keys += [("000001", DATES[-1], measures[0])] * (len(keys) // 2)
    rng.shuffle(keys)
    rows = [
        _generate_row(rng, dataset, *key) | {"source_row": i}
        for i, key in enumerate(keys)
    ]
    rng.shuffle(rows)
    return rows


def _generate_row(
    rng: random.Random, dataset: Dataset, hospital: str, date: str, measure: str
) -> dict:
    def generate_number() -> str | None:
        valid_value = rng.choice([str(rng.randint(1, 5)), f"{rng.uniform(1, 5):.2f}"])
        return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.2 else valid_value

    def generate_contact_value(*edge_cases: str) -> str:
        if rng.random() < 0.1:
            return rng.choice(edge_cases)
        return f"{rng.randrange(4000):04}"

    return {
        **{
            name: rng.choice([*values, *values, None])
            for name, values in TEXT_VALUES_BY_COLUMN.items()
        },
        **{name: generate_number() for name in (*dataset.numbers, *COUNT_COLUMNS)},
        dataset.measure_column: None if rng.random() < 0.03 else measure,
        "facility_id": hospital,
        "snapshot_date": date,
        "address": generate_contact_value("", "not available", " 1 mill lane"),
        "telephone_number": rng.choice(["(555) 010-", "555010"])
        + generate_contact_value("", "12345"),
        "ingested_at": NOON
        + timedelta(hours=rng.choice([-900, -1, 0, 11.99, 12, 700])),
    }


def _generate_csv(rng: random.Random, dataset: Dataset, rows: list[dict]) -> str:
    columns = [*dataset.source_columns, "footnote"]
    if rng.random() < 0.5:
        columns = rng.sample(columns, len(columns) - rng.randint(0, 1))
    convert_case = rng.choice([str.title, str.upper])
    header = [convert_case(name).replace("_", rng.choice(" /")) for name in columns]
    quote_all = rng.random() < 0.5
    line_end = rng.choice(["\n", "\r\n"])

    def format_field(value: str | None) -> str:
        text = rng.choice(["", "N/A", "null"]) if value is None else value
        text = text.encode("latin-1", "replace").decode("latin-1")
        needs_quotes = quote_all or set(text) & set(',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [header, *([row[name] for name in columns] for row in rows)]
    return line_end.join(",".join(map(format_field, record)) for record in records)
