"""Small input tables covering edge cases. All data, including messages and malformed text, is synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quern.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<SMALLINT>": pa.list_(pa.int16()),
}
_MICROS_PER_DAY = 86_400_000_000


def write_table(data_dir: Path, name: str, rows: list) -> str:
    """Write rows to Parquet as the input table ``name`` and return the directory path."""
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in map(str.split, SCHEMAS[name].split(", "))
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_weather_line(
    day="20070101", time="0100", dry="40", dew="30", humidity="70", wind="5"
) -> str:
    return (
        f"1,{day},{time},A,-,C,10,-,{dry},{dew},35,{humidity},{wind},0,-,0,29.9,-,1,H,-"
    )


def _make_weather_rows(rng: random.Random) -> list:
    lines = [
        None,
        "",
        "Station,Date,Time,a,b,c,d,e,Dry,Dew,Wet,Humidity,Wind",
        make_weather_line(),
        make_weather_line(),
        make_weather_line(dry=" 41 ", dew=" -3.5", humidity="+100", wind="9\r"),
        make_weather_line(dry="NaN", dew="5d", humidity="1e3", wind="12s"),
        make_weather_line(dry="4.", dew=".5", humidity="٣", wind="\x1c7"),
        make_weather_line(day="20070230"),
        make_weather_line(day="2007"),
        make_weather_line(day=""),
        make_weather_line(day=" 20070102"),
        make_weather_line(day="20070102\n"),
        make_weather_line(time="2400"),
        make_weather_line(time="0060"),
        make_weather_line(day="20080229", time="2359", humidity="9"),
        ",".join(make_weather_line(day="20070103").split(",")[:10]),
        ",".join(make_weather_line(day="20070104").split(",")[:12]),
        make_weather_line(day="20070105") + ",x" * 5000,
    ]
    stuck_sensor_rows = [
        (
            2,
            0,
            make_weather_line(
                "20070301", f"{hour:02}00", dry="0.1", dew="0.1", wind=hour
            ),
        )
        for hour in range(14)
    ]
    duplicate_time_rows = [
        (
            3,
            rng.randrange(5),
            make_weather_line("20070401", f"00{n // 3:02}", rng.randrange(9)),
        )
        for n in range(60)
    ]
    return (
        [(1, 7, line) for line in lines]
        + stuck_sensor_rows
        + duplicate_time_rows
        + [(4, 1, make_weather_line("20070501"))] * 40
    )


def _make_book_rows() -> list:
    texts = [
        None,
        "",
        " \r\n　",
        "123 ... 456",
        "a a a B! b, B? (b) Don't don't DON'T dont " + "x9 " * 900,
        "Café café CAFÉ café café «quoted» «quoted» «quoted» «quoted»",
        "ΟΔΟΣ οδος ΟΔΟΣ οδος İ 漢字 漢字 漢字 漢字 𝐀𝐁",
        "one copy\r\nof a text\rhere\n",
        "one copy\r\nof a text\rhere\n",
    ]
    return [(f"book {i}.txt", text) for i, text in enumerate(texts)]


def _make_message_rows() -> list:
    lines = [
        None,
        "",
        "ham",
        "\tno label",
        "Ham\tmiscased label",
        "ham\t",
        "ham\tThe cats don't pay 5 cafés",
        "ham\tThe cats don't pay 5 cafés",
        "spam\tThe cats don't pay 5 cafés",
        'spam\tWIN "£100"\tor $5 at www.prize.example now now',
        "spam\t😀straße geese was x",
        "ham\t   ",
        "ham\t" + "long cats " * 3000,
    ]
    return [(3 * i, line) for i, line in enumerate(lines + ["ham\tok see you"] * 20)]


def _make_post_rows() -> list:
    texts = [
        None,
        "",
        "Cats and geese, cats!",
        "see HTTP://Sub.Shop.CO.example:80/a?b=www.x.example and www.shop.co.example. then https://shop.example/",
        "http://example http://co.example http://nowhere.invalid http://a..example www. http:// www.example",
        "line\nbreak_here 42 ée ½ was http://shop.example cats",
        "xhttps://www.only-in-test.example/path cats",
        "word " * 400 + "last",
    ]
    labels = ["sexist", "not sexist", "not sexist", None, "Sexist "]
    splits = ["test" if n % 8 == 6 or n > 30 else "train" for n in range(40)]
    rows = [
        (f"post-{n}", texts[n % 8], labels[n % 5], "none" if n % 3 else None, splits[n])
        for n in range(40)
    ]
    return (
        rows
        + rows[2:5] * 3
        + [("post-dev", "dogs cats", "sexist", "category 1", "dev")]
    )


_LEXICON = [
    *(("stop", form, None) for form in ("the", "and", "don't", "be", "now")),
    *(
        ("lemma", *pair)
        for pair in (
            ("cats", "cat"),
            ("geese", "goose"),
            ("was", "be"),
            ("cat", "kit"),
            ("now", "no"),
        )
    ),
    ("lemma", "see", None),
    *(("suffix", form, None) for form in ("example", "co.example")),
]


def _inject_missing_values(
    rng: random.Random, values: list, missing_rate: float = 0.01
) -> list:
    missing_values = (
        rng.choice([None, math.nan]) if isinstance(value, float) else None
        for value in values
    )
    return [
        missing if rng.random() < missing_rate else value
        for value, missing in zip(values, missing_values)
    ]


def _random_floats(
    rng: random.Random, count: int, low: float, high: float
) -> list[float]:
    return [round(rng.uniform(low, high), 1) for _ in range(count)]


def _make_scan_row(rng: random.Random) -> list:
    temperatures = [35.0, 36.0, 36.5, 37.0, 37.5, 38.0]
    categories = [
        rng.choice(["18-20", "21-25", ">60"]),
        rng.choice(["A", "a", "A ", "é"]),
        "Female",
    ]
    ambient = [
        rng.choice([20.0, 21.5, 23.5, 24.0, 24.5, 26.5]),
        30.0,
        *_random_floats(rng, 2, 0, 1),
    ]
    return _inject_missing_values(
        rng,
        [
            *categories,
            *ambient,
            *_random_floats(rng, 12, 35.5, 38),
            *rng.choices(temperatures, k=2),
        ],
    )


def _make_district_row(rng: random.Random) -> list:
    rooms = rng.choice([0.0, 10.0, 25.0])
    households = rng.choice([0.0, 2.0, 4.0])
    housing = [
        *_random_floats(rng, 2, -5, 5),
        30.0,
        rooms,
        *_random_floats(rng, 1, 1, 9),
        rng.choice([4.0, 8.0]),
        households,
    ]
    income = rng.choice([0.0, 1.5, 1.6, 3.0, 6.0, 9.0])
    ocean_proximity = rng.choice(["INLAND", "inland", "<1H"])
    town = [
        *_random_floats(rng, 3, 0, 9),
        0,
        0.5,
        rng.choice([5.1, 5.2, 5.3]),
        1.0,
        2.0,
        rng.choice([1, 2]),
        3,
        *[1.0] * 3,
    ]
    return _inject_missing_values(
        rng,
        [*housing, income, *_random_floats(rng, 1, 1, 5), ocean_proximity, *town],
        0.04,
    )


def _make_image_rows(rng: random.Random) -> list:
    images = [
        [0] * 784,
        [255] * 784,
        *([rng.choice([0, 0, 7, 255]) for _ in range(784)] for _ in range(4)),
    ]
    return [
        (n, "test" if n % 4 == 0 else "train", rng.randrange(10), images[n % 9 % 6])
        for n in range(40)
    ]


def write_all_tables(data_dir: Path) -> None:
    """Write every input table to ``data_dir``."""
    rng = random.Random(1)
    patient = [50, 1, 2, 120, 200, 0, 1, 150, 0, 1.5, 2]
    event_types = ["click", "view", "Click", "error"]
    rows_by_table = {
        "weather_lines": _make_weather_rows(rng),
        "books": _make_book_rows(),
        "sms_lines": _make_message_rows(),
        "posts": _make_post_rows(),
        "lexicon": _LEXICON,
        "health_survey": [
            (
                n,
                None,
                1.0 if n == 0 else math.nan,
                *_inject_missing_values(rng, _random_floats(rng, 20, 0, 99), 0.2),
            )
            for n in range(9)
        ],
        "heart_features": [
            (
                n,
                *(9 * value if n == 5 else value for value in patient),
                *_inject_missing_values(rng, [n % 4 * 1.0, 3.0], 0.1),
            )
            for n in range(30)
        ],
        "heart_targets": [(n, n % 5) for n in [*range(2, 33), *[7] * 20]],
        "thermal_scans": [(n, *_make_scan_row(rng)) for n in range(60)]
        + [(60, *[None] * 21)],
        "districts": [(n, *_make_district_row(rng)) for n in range(170)],
        "wine_samples": [
            (
                n,
                "white",
                *_inject_missing_values(
                    rng,
                    [
                        *_random_floats(rng, 10, 0, 500 if n == 3 else 5),
                        0.1,
                        rng.randint(3, 9),
                    ],
                ),
            )
            for n in range(40)
        ]
        + [(40, "red", None, *[1.0] * 9, 0.1, 5)],
        "digit_images": _make_image_rows(rng),
        "events": [
            (
                n // 2,
                *_inject_missing_values(
                    rng,
                    [n % 3 * _MICROS_PER_DAY, n % 4, rng.choice(event_types), -n / 4],
                    0.1,
                ),
            )
            for n in range(90)
        ],
    }
    for name, rows in rows_by_table.items():
        write_table(data_dir, name, rows)
