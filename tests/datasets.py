"""Small test datasets. All names, prices and malformed files are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from priceloupe.schema import (
    FEED_SCHEMA,
    FILE_DROP_SCHEMA,
    LISTING_SCHEMA,
    RAW_FILE_SCHEMA,
)

HEADER = ",".join(LISTING_SCHEMA.names)
START_TIME = datetime(2024, 3, 4)

_SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "listing_feed": FEED_SCHEMA,
    "listing_files": RAW_FILE_SCHEMA,
    "file_drops": FILE_DROP_SCHEMA,
    "misquoted_files": RAW_FILE_SCHEMA,
}

# Brands and prices for which the report rules and running statistics rules give different results.
_EDGE_PRICES = {
    "Alder": [
        "$1,000",
        "$2,000",
        "$4,000",
        "$9,000",
        "Price on request",
        "Price on request",
        None,
    ],
    "Björk & Co": ["$545"],
    "Cedar": ["Price on request", "$0"],
    "Dune": ["€99", "$1,234,567.50", "-$5"],
    None: [None],
}

_BRANDS = [
    None,
    "",
    "N/A",
    "alder",
    " Alder",
    "007",
    "7",
    'Fir, "Elm" & Co/',
    "Né",
    "Né",
]
_IRREGULAR_PRICES = [
    None,
    "",
    "Price on request",
    "$0",
    "-$500",
    "NaN",
    "1e999",
    "1.2e+04",
    " $7 ",
    "$",
]
_TITLES = [
    None,
    "",
    'say "hi", ok',
    "two\nlines",
    " padded ",
    "ends in \\",
    "時計 ⌚",
    "#1",
]
_ATTRIBUTES = {
    "model": [None, "", "N/A", "Diver", "Pilot"],
    "ref": [None, "", "N/A", "-", "012", "12"],
    "mvmt": [None, "", "Quartz"],
    "casem": [None, "Steel"],
    "yop": [None, "2019", "ca. 1999", "1990s", "20190", "0000 2001", "1799"],
    "size": [None, "40 mm", "38,5 mm", "4 CM", '1.6"', "large"],
}


def make_listing(id, **values):
    return {**dict.fromkeys(LISTING_SCHEMA.names), "id": id, **values}


def make_sighting(chunk_id, line_no, id, seen=None, arrived=0, **values):
    """Build a feed row. ``seen`` and ``arrived`` are offsets in hours from ``START_TIME``."""
    return {
        "chunk_id": chunk_id,
        "line_no": line_no,
        "arrived_at": START_TIME + timedelta(hours=arrived),
        "seen_at": None if seen is None else START_TIME + timedelta(hours=seen),
        **make_listing(id, **values),
    }


def make_edge_case_listings():
    offers = [
        (brand, price) for brand, prices in _EDGE_PRICES.items() for price in prices
    ]
    return [
        make_listing(n, brand=brand, price=price)
        for n, (brand, price) in enumerate(offers, 1)
    ]


def create_dataframe(spark, rows, schema=LISTING_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_dataset(data_dir, **tables):
    """Write the given tables, plus empty ones for any omitted, and return the directory path."""
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def write_edge_case_dataset(data_dir):
    """Write data with nulls, empty strings, 64-bit ids, ties and hot keys (a third of the rows)."""
    rng = random.Random(7)
    listings = _generate_listings(rng)
    return write_dataset(
        data_dir,
        listings=listings,
        listing_feed=_generate_feed(rng, listings),
        listing_files=[
            {"file_id": id, "content": text} for id, text in _MALFORMED_FILES.items()
        ],
        file_drops=[
            {
                "file_id": id,
                "path": path,
                "dropped_at": START_TIME + timedelta(days=day),
            }
            for id, path, day in _FILE_DROPS
        ],
    )


def _generate_offer(rng):
    regular_price = f"${round(rng.lognormvariate(8, 1.2)) + 1:,}"
    return {
        "name": rng.choice(_TITLES),
        "price": rng.choice(_IRREGULAR_PRICES) if rng.random() < 0.3 else regular_price,
        "brand": "Birch" if rng.random() < 0.4 else rng.choice(_BRANDS),
        **{name: rng.choice(values) for name, values in _ATTRIBUTES.items()},
    }


def _generate_listings(rng):
    duplicate = {
        "name": "copy",
        "price": "$1,234.56",
        "brand": "Gorse",
        "ref": "1",
        "yop": "2001",
    }
    chained_offers = [
        {
            "name": f"title {n // 2}",
            "price": f"${(n + 1) // 2 + 1}",
            "brand": "Hazel",
            "ref": "2",
        }
        for n in range(40)
    ]
    offers = [
        *(_generate_offer(rng) for _ in range(350)),
        *[duplicate] * 200,
        *chained_offers,
    ]
    rng.shuffle(offers)
    ids = [-(2**63), -7, 2**63 - 1, *range(2**40, 2**40 + 3 * len(offers), 3)]
    return [
        *make_edge_case_listings(),
        *(make_listing(id, **offer) for id, offer in zip(ids, offers)),
    ]


def _generate_feed(rng, listings):
    prices = ["$1", "$1.00", "$2", None]
    hot_key_rows = [
        {"id": 3, "seen": n / 50, "brand": "Alder", "price": rng.choice(prices)}
        for n in range(200)
    ]
    ids = [None, 99, *(row["id"] for row in listings[:60])]
    random_rows = [
        {
            "id": rng.choice(ids),
            "seen": rng.choice([None, 1, 30, 400, 700]),
            **_generate_offer(rng),
        }
        for _ in range(250)
    ]
    unchanged_rows = [{**row, "seen": 5} for row in listings[100:110]]
    rows = [
        *hot_key_rows,
        *random_rows,
        *random_rows[:40],
        *[random_rows[0]] * 150,
        *unchanged_rows,
    ]
    rng.shuffle(rows)
    arrival_hours = [600, 2, 336, 336, 335.99, 100, 30]
    return [
        make_sighting(n % 7, n // 7 + 1, arrived=arrival_hours[n % 7], **values)
        for n, values in enumerate(rows)
    ]


_TRAILING_CSV_FIELDS = "Diver,012,Quartz,Steel,Steel,2019,New,Men,40 mm,Good"

# Deliberately malformed CSV files.
_MALFORMED_FILES = {
    -1: "",
    0: HEADER,
    1: f'{HEADER}\n1,"a ""b"", c\nd","$1,000",Alder,{_TRAILING_CSV_FIELDS}\n\n+2,"w\\",$5, Alder ,{_TRAILING_CSV_FIELDS}',
    2: (
        f'\r\n{HEADER[2:]}\r\n3,"x\ny",$7,Birch\r\n\r\n'
        f"{HEADER[2:]}\r\n{HEADER}\r\n4,,,,{_TRAILING_CSV_FIELDS},\r\n"
    ),
    3: (
        f"a,b\n5,t,$62,500,Alder,{_TRAILING_CSV_FIELDS}\r\n\r\n6,t,$8,Cedar\r\n"
        f"a,b\n,t,Price on request,Dune,{_TRAILING_CSV_FIELDS}\n"
    ),
    2
    ** 40: "\n".join(
        [
            HEADER,
            '""',
            " ",
            ",",
            *(
                f"{id},t,$9,Né,{_TRAILING_CSV_FIELDS}"
                for id in (2**63, "1.0", " 7", -5, -5)
            ),
        ]
    ),
}

# (file_id, path, day) tuples covering overwritten paths, a timestamp tie, a duplicate log entry,
# an unknown file id and unusual paths.
_FILE_DROPS = [
    (1, "in/a.csv", 0),
    (1, "in/a.csv", 0),
    (2, "in/a.csv", 20),
    (1, "in/copy.csv", 10),
    (3, "in/b.csv", 11),
    (2, "in/b.csv", 11),
    (77, "in/unknown.csv", 1),
    (3, "in/unknown.csv", 2),
    (3, "../_hidden [1].csv", 27),
    (2**40, "", 26),
    (-1, "in/empty.csv", 5),
]
