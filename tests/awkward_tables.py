"""Small synthetic input tables with edge cases: nulls, ties, duplicates and malformed text."""

import datetime
import random

from tabloom.sources.schemas import BASE_MODELS, SPEND_COLUMNS, TABLE_SCHEMAS
from tests.support import write_table

CATALOGUE_VALUES = {
    "product_id": ["0001", "0002", "0003", "12E4"],
    "product_name": [
        "Sweatshirt",
        "SWEATSHIRT",
        "Short-sleeved Shirt Dress",
        " Dress",
        "Candle",
        "Éclair Short",
        "",
    ],
    "price": [-1.0, -3.5, 0.0, 9.99, 9.99, 19.99, 500.0],
    "colors": [
        "FF8000",
        "##000142",
        "12E345",
        "272628,FFFFFF",
        "zz0000",
        "FFF",
        " FFFFFF",
        "abcdef",
    ],
    "main_cat_code": [
        "WOMEN_tops",
        "ladies_shoes",
        "men_jeans",
        "garment_care",
        "kids",
    ],
    "details": [
        "One line",
        "First\r\nSecond",
        "\nStarts empty",
        'A 2" hem, "quoted"\nMore',
    ],
    "materials": [
        "Shell:Cotton 80%, Wool 20%\r\nLining:cotton 100%\r\n",
        "Shell: Cotton 80%\nShell:Cotton 99.5%\nShell:Cotton\nCotton 100%",
        ":Modal 100%\n:Modal 100%\n Trim:A:B  5% ",
        "Sole :Rubber 100%\nSole:Rubber 100%\nSole:Rubber 1000%\nUpper:Wool 5%, note : none",
        "",
    ],
}

VEHICLE_VALUES = {
    "brand": ["Alder", "Alder", "alder", " Alder", "Ébène", "\U0001f697", "￦", ""],
    "model": ["One", "One", "One", "Two", "Two's `x`", "Three|Four", "10", "9"],
    "model_year": [1999, 2010, 2010, 2020, 2024, 99, 10000],
    "milage": [-101, -1, 0, 99, 100, 950, 51_000, 999_999],
    "fuel_type": ["Petrol", "–", "not supported", "– "],
    "engine": [
        "300.0HP 3.5L V6 Cylinder",
        "2.0 Liter Turbo GDI",
        "6 Cyl, 221 HP, 2.6 L",
        "–",
        "Turbo–GDI 9.HP",
        "éGDI ٣L",
    ],
    "transmission": [
        "8-Speed A/T",
        "06 -Speed manual",
        "Automatic",
        "semiautomatic",
        "M/T–",
        "–",
    ],
    "ext_col": ["Black", "black", "Misty Teal"],
    "int_col": ["Grey"],
    "accident": ["Damage on record", "No damage on record"],
    "clean_title": ["Yes", "yes", "Yes ", "No"],
}

EXTRA_VEHICLE_VALUES = {
    **VEHICLE_VALUES,
    "milage": ["51,000 mi.", "-1 mi.", "unknown", "9" * 25],
    "price": ["$10,300", "$9,500.50", "$8 000", "ask the seller", "9" * 19],
}

PASSENGER_VALUES = {
    "home_planet": ["Korveth", "korveth", "Il.maris `I`", "Tes, sune"],
    "cryo_sleep": [True, False],
    "cabin": ["F/12/S", "f/12/S", "F/x/S", "F//P", "F/12", "F", "A/007/S/2", ""],
    "destination": ["Velq-4c"],
    "age": [0.0, 21.0, 21.0, 35.0, 70.0],
    **{
        name: [0.0, 0.0, 0.0, -1.0, -0.5, 12.0, 300.0, 4000.0] for name in SPEND_COLUMNS
    },
    "passenger_name": ['Tarn "the Younger", Jr'],
}


def _rows(rng: random.Random, column_values: dict, count: int) -> list[dict]:
    """Generate random rows with about 10% null values. A third are duplicates of one row, and the last is all null."""
    rows = [
        {name: rng.choice(values) for name, values in column_values.items()}
        for _ in range(count - count // 3 - 1)
    ]
    rows_with_nulls = [
        {name: None if rng.random() < 0.1 else value for name, value in row.items()}
        for row in rows
    ]
    return [*rows_with_nulls, *(dict(rows[0]) for _ in range(count // 3)), {}]


def _generate_csv(rng: random.Random, table: str, rows: list[dict]) -> str:
    def format_cell(value) -> str:
        if value is None or rng.random() < 0.02:
            return rng.choice(
                [
                    "",
                    "NA",
                    '"N/A"',
                    "NaN",
                    "None",
                    "null",
                    '""',
                    "tbd",
                    " 12",
                    "1.5",
                    "9" * 20,
                ]
            )
        text = str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.2 or set(text) & set(',"\r\n')
            else text
        )

    lines = [",".join(TABLE_SCHEMAS[table])]
    for row in rows:
        cells = [format_cell(row.get(name)) for name in TABLE_SCHEMAS[table]]
        lines.append(
            ",".join(
                rng.choices(
                    [cells, cells[:-1], [*cells, "x"], [], [" "]], [20, 1, 1, 1, 1]
                )[0]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending, line_ending * 2])


def _generate_deliveries(rng: random.Random, tables: dict) -> list[dict]:
    source_tables = {
        "catalogue": "catalogue",
        "vehicles": "vehicles_train",
        "extra": "vehicles_extra",
        "passengers": "passengers_train",
    }
    files = [("weather", "a,b\n1,2\n"), ("weather", "a,b\n1,2\n")]
    for dataset, table in source_tables.items():
        bodies = [
            _generate_csv(rng, table, rng.choices(tables[table][:25], k=size))
            for size in (0, 5, 20, 20, 20)
        ]
        first_column, second_column, rest = bodies[1].split(",", 2)
        edge_case_bodies = [
            None,
            None,
            "",
            "\r\n\n",
            f"{second_column},{rest}",
            f"{second_column},{first_column},{rest}",
            f'\n"{first_column}",{second_column},{rest}',
        ]
        files += [(dataset, body) for body in (*bodies, bodies[2], *edge_case_bodies)]
    rng.shuffle(files)
    timestamps = [
        datetime.datetime(2025, 3, day, tzinfo=datetime.UTC) for day in (1, 2, 3)
    ]
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "exported_at": rng.choice(timestamps),
            "landed_at": timestamps[-1],
            "body": body,
        }
        for file_id, (dataset, body) in enumerate(files)
    ]


def write_edge_case_tables(directory, seed: int = 7) -> str:
    rng = random.Random(seed)
    prices = [-1, 0, 4000, 4000, 4000, 9000, 15_000, 22_500, 800_000]
    predictions = {name: [-50.0, 4000.0, 8000.5, 21_000.0] for name in BASE_MODELS}
    passenger_ids = [
        "",
        "7",
        "7_x",
        "7_1234567890",
        "7_03_9",
        *(f"{i:04}_0{i % 3 + 1}" for i in range(120)),
    ]
    tables = {
        "catalogue": [
            {**row, "row_no": 2 * i}
            for i, row in enumerate(_rows(rng, CATALOGUE_VALUES, 150))
        ],
        "category_keywords": [
            {"keyword_no": keyword_no, "keyword": keyword}
            for keyword_no, keyword in (
                (5, "dress"),
                (1, "shirt"),
                (2, "sweatshirt"),
                (3, "short"),
                (9, "shirt"),
                (7, "kilt"),
            )
        ],
        "vehicles_train": [
            {**row, "id": 3 * i - 20, "price": rng.choice(prices)}
            for i, row in enumerate(_rows(rng, VEHICLE_VALUES, 120))
        ],
        "vehicles_test": [
            {**row, "id": i}
            for i, row in enumerate(
                _rows(
                    rng,
                    {**VEHICLE_VALUES, "brand": ["Alder", "New"], "int_col": [None]},
                    60,
                )
            )
        ],
        "vehicles_extra": _rows(rng, EXTRA_VEHICLE_VALUES, 45),
        "base_oof": [
            {**row, "id": 3 * i - 26, "run_version": version, "fold": i % num_folds}
            for version, count, num_folds in ((6, 4, 1), (7, 30, 3), (8, 100, 5))
            for i, row in enumerate(_rows(rng, predictions, count))
        ],
        "base_test": [
            {**row, "id": i, "run_version": version}
            for version, count in ((7, 40), (8, 30))
            for i, row in enumerate(_rows(rng, predictions, count))
        ],
        "passengers_train": [
            {**row, "passenger_id": passenger_id, "transported": rng.random() < 0.5}
            for passenger_id, row in zip(
                passenger_ids, _rows(rng, PASSENGER_VALUES, 90)
            )
        ],
        "passengers_test": [
            {**row, "passenger_id": passenger_id}
            for passenger_id, row in zip(
                passenger_ids[80:],
                _rows(rng, {**PASSENGER_VALUES, "destination": ["Velq-4c", "New"]}, 40),
            )
        ],
    }
    run_predictions = [
        {
            "passenger_id": passenger_id,
            "run_no": run_no,
            "run_date": datetime.date(2025, 3, day),
            "model_name": model,
            "true_transport": model == "one class" or rng.random() < 0.5,
            "predicted_transport": rng.random() < 0.5,
            "score": rng.choice([None, 0.0, 0.25, 0.25, 0.8, 1.0]),
        }
        for run_no, day, models in (
            (1, 3, ["one class"]),
            (2, 10, ["a/b=c", "007"]),
            (3, 10, ["007", "", "tree", "Tree"]),
        )
        for model in models
        for passenger_id in rng.sample(passenger_ids[:100], 30)
    ]
    tables["vehicles_intake"] = [
        {**row, "price": 5000} for row in tables["vehicles_test"]
    ]
    tables["passenger_runs"] = run_predictions + run_predictions[::7]
    tables["csv_files"] = _generate_deliveries(rng, tables)
    for name, rows in tables.items():
        write_table(directory, name, rows)
    return str(directory)
