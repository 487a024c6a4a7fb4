"""Builders for small OLTP test datasets. All names, IDs and amounts are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources import operational as oltp
from tallyhouse.sources.table import Field, Table

FIRST_EXTRACT = datetime(2011, 1, 1, 2)

# SQL type -> (Arrow type, default value for required columns that a test omits).
_TYPES = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 0),
    "smallint": (pa.int16(), 1),
    "boolean": (pa.bool_(), True),
    "string": (pa.string(), "x"),
    "binary": (pa.binary(), b""),
    "date": (pa.date32(), date(2010, 1, 1)),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2013, 1, 1)),
}


class SourceBuilder:
    """Row-by-row builder for source table test data."""

    def __init__(self):
        self.rows = {table: [] for table in oltp.ALL_TABLES}
        self._ids = count(1000)

    @classmethod
    def stocked(cls) -> SourceBuilder:
        """Return a builder seeded with one country, territory, rep, product and customer.

        Their numeric IDs are all 1. No orders are added.
        """
        builder = cls()
        builder.add(oltp.COUNTRIES, country_region_code="N1", country_name="Norland")
        builder.territory(1, "Coast", "N1", "Boreal")
        builder.add(
            oltp.SALES_PERSONS, business_entity_id=1, territory_id=1, sales_quota=100
        )
        builder.add(oltp.CATEGORIES, product_category_id=1, category_name="Watercraft")
        builder.add(
            oltp.SUBCATEGORIES, product_subcategory_id=1, subcategory_name="Kayaks"
        )
        builder.product(1, "Kayak")
        builder.customer(1)
        return builder

    def add(self, table: Table, **values) -> dict:
        """Add a row. Decimals accept numbers or strings; timestamps also accept ISO strings."""
        assert set(values) <= set(table.columns)
        row = {field.name: _value(field, values) for field in table.fields}
        self.rows.setdefault(table, []).append(row)
        return row

    def territory(self, territory_id, name, country_code, region_group) -> None:
        """Add a territory."""
        self.add(
            oltp.TERRITORIES,
            territory_id=territory_id,
            territory_name=name,
            country_region_code=country_code,
            region_group=region_group,
        )

    def product(self, product_id, name, subcategory_id=1, cost=0, **values) -> None:
        """Add a product."""
        self.add(
            oltp.PRODUCTS,
            product_id=product_id,
            product_name=name,
            product_subcategory_id=subcategory_id,
            standard_cost=cost,
            **values,
        )

    def customer(
        self, customer_id, extract_ts=FIRST_EXTRACT, territory_id=1, **person
    ) -> None:
        """Add matching customer and person rows to the extract taken at ``extract_ts``."""
        ids = {"customer_id": customer_id, "person_id": customer_id}
        self.add(
            oltp.CUSTOMER_EXTRACTS,
            extract_ts=extract_ts,
            territory_id=territory_id,
            **ids,
        )
        names = {"first_name": "Ari", "last_name": f"Vale{customer_id}"} | person
        self.add(
            oltp.PERSON_EXTRACTS,
            business_entity_id=customer_id,
            extract_ts=extract_ts,
            **names,
        )

    def order(self, order_date, *line_totals, product_id=1, **header) -> int:
        """Add an order with one line per amount and return its ID."""
        header = {"sales_order_id": next(self._ids), "territory_id": 1} | header
        self.add(oltp.ORDER_HEADERS, order_date=order_date, **header)
        for line_total in line_totals:
            self.line(header["sales_order_id"], line_total, product_id=product_id)
        return header["sales_order_id"]

    def line(self, order_id, line_total, **values) -> dict:
        """Add an order line."""
        values = {"sales_order_detail_id": next(self._ids)} | values
        return self.add(
            oltp.ORDER_LINES, sales_order_id=order_id, line_total=line_total, **values
        )

    def change(self, change_seq, change_op, order_id, **values) -> dict:
        """Add a web order CDC event with valid defaults that ``values`` can override."""
        defaults = {"order_date": "2015-01-01", "order_status": 1, "customer_id": 1}
        defaults |= {"territory_id": 1, "sub_total": 10, "tax_amt": 1, "freight": 2}
        ids = {
            "change_seq": change_seq,
            "change_op": change_op,
            "sales_order_id": order_id,
        }
        values = values if change_op == "D" else defaults | values
        return self.add(oltp.WEB_ORDER_CHANGES, **ids, **values)

    def write(self, source_dir: Path) -> str:
        """Write each table as a directory with one Parquet file and return the source path."""
        for table, rows in self.rows.items():
            append_source_file(source_dir, table, rows)
        return str(source_dir)


def append_source_file(source_dir: Path | str, table: Table, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(source_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema([(field.name, _arrow_type(field)[0]) for field in table.fields])
    name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def build_edge_case_source(seed: int) -> SourceBuilder:
    """Generate random edge-case source data that still satisfies key and NOT NULL constraints."""
    builder = SourceBuilder()
    rng = random.Random(seed)
    _add_edge_case_catalogues(builder, rng)
    _add_edge_case_customers(builder, rng)
    _add_edge_case_orders(builder, rng)
    _add_edge_case_changes(builder, rng)
    for table in (*oltp.EXTRACTS, oltp.WEB_ORDER_CHANGES):
        rows = builder.rows[table]
        rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
            len(rows) // 2
        )
    for rows in builder.rows.values():
        rng.shuffle(rows)
    return builder


_CUSTOMER_IDS = [-5, 0, 2**62, *range(1, 40)]
_EDGE_CASE_NAMES = [
    "Ari",
    "ari",
    "Ari ",
    " ",
    "",
    "A|ri",
    "A\\",
    "Zoë",
    "Zoë",
    "\tAri",
    "\U0001d4b5",
]


def _add_edge_case_catalogues(builder: SourceBuilder, rng: random.Random) -> None:
    for code, name in [
        ("N1", "Norland"),
        ("n1", "norland"),
        ("S1", "Norland"),
        ("E1", "Ést"),
    ]:
        builder.add(oltp.COUNTRIES, country_region_code=code, country_name=name)
    builder.territory(0, "Coast", "N1", "Boreal")
    builder.territory(1, "Coast", "E1", "Meridian")
    builder.territory(2, "coast", "n1", "Boreal")
    builder.territory(3, "Hills", "??", "Outer Isles")
    builder.territory(4, "Unknown", "S1", "Unknown")
    builder.territory(5, "Coast", "N1", "Boreal")
    for rep, quota in enumerate([None, 0, 500, 500, -10, "90000.5", 100]):
        territory_id = rng.choice([None, 0, 1, 3, 99])
        builder.add(
            oltp.SALES_PERSONS,
            business_entity_id=rep,
            sales_quota=quota,
            territory_id=territory_id,
        )
    for employee, hire_date in [
        (0, date(2009, 1, 1)),
        (1, None),
        (2, date(2009, 1, 1)),
        (77, None),
    ]:
        builder.add(oltp.EMPLOYEES, business_entity_id=employee, hire_date=hire_date)
    for category, name in enumerate(
        ["Watercraft", "Winter Gear", "Watercraft", "Ａ", "\U0001d4b5"]
    ):
        builder.add(oltp.CATEGORIES, product_category_id=category, category_name=name)
    for subcategory_id in range(8):
        builder.add(
            oltp.SUBCATEGORIES,
            product_subcategory_id=subcategory_id,
            product_category_id=subcategory_id % 6,
            subcategory_name=rng.choice(["Parts", "parts", "Boats"]),
        )
    for product_id in range(30):
        subcategory_id = rng.choice([None, 99, *range(8)])
        cost = rng.choice([0, 7, "12.3457"])
        name = rng.choice([*_EDGE_CASE_NAMES, "p" * 51, f"Item {product_id}"])
        builder.product(
            product_id, name, subcategory_id, cost, color=rng.choice([None, "Red"])
        )


def _add_edge_case_customers(builder: SourceBuilder, rng: random.Random) -> None:
    timestamps = [
        "2011-03-14 02:00",
        "2012-02-29 00:00",
        "2013-05-21 02:00",
        "2013-05-21 14:30",
    ]
    timestamps += ["2013-05-21 23:59:59.999999", "2014-03-09 02:30"]
    choices = {
        "territory_id": [None, 0, 1, 2, 3, 99],
        "account_number": ["A1", "a1", "", "0123456789abcdef"],
        "first_name": _EDGE_CASE_NAMES,
        "last_name": _EDGE_CASE_NAMES,
        "title": [None, "Mx"],
        "email_promotion": [0, 1],
    }
    for customer_id in _CUSTOMER_IDS:
        state = {name: rng.choice(values) for name, values in choices.items()}
        person_id = rng.choice(
            [None, 1, 1, 12345, customer_id, customer_id, customer_id]
        )
        for extract_ts in timestamps[rng.randrange(3) * rng.randrange(3) :]:
            if rng.random() < 0.6:
                changed_column = rng.choice(list(choices))
                state[changed_column] = rng.choice(choices[changed_column])
            for table, ids in [
                (
                    oltp.CUSTOMER_EXTRACTS,
                    {"customer_id": customer_id, "person_id": person_id},
                ),
                (oltp.PERSON_EXTRACTS, {"business_entity_id": customer_id}),
            ]:
                if rng.random() < 0.85:
                    attrs = {
                        name: value
                        for name, value in state.items()
                        if name in table.columns
                    }
                    builder.add(table, extract_ts=extract_ts, **ids, **attrs)
    builder.add(oltp.PERSON_EXTRACTS, business_entity_id=1, extract_ts="2020-01-01")


def _add_edge_case_orders(builder: SourceBuilder, rng: random.Random) -> None:
    boundary_dates = [
        "1900-01-01",
        "2009-12-31 23:59:59.999999",
        "2010-01-01",
        "2012-02-28",
    ]
    boundary_dates += [
        "2012-02-29 12:00",
        "2012-08-15 23:59",
        "2012-08-16",
        "2013-02-28",
    ]
    boundary_dates += [
        "2013-05-20 23:59",
        "2013-05-21 01:00",
        "2013-06-30 23:59",
        "2013-08-15 23:59",
    ]
    boundary_dates += ["2014-06-30 23:59", "2016-02-29", "2031-01-01"]
    amounts = [0, 50, -50, 50, 500, 5000, "0.0001", "-0.01", "33.3333", "98765432.1234"]
    for order_index in range(260):
        random_ts = datetime(2011, 1, 1) + timedelta(hours=rng.randrange(4 * 365 * 24))
        order_id = builder.order(
            rng.choice(boundary_dates) if order_index % 3 == 0 else random_ts,
            sales_order_id=(order_index - 3) * 2**40,
            customer_id=rng.choice([1, rng.choice(_CUSTOMER_IDS), rng.randrange(45)]),
            territory_id=rng.choice([None, 99, -1, 0, 0, 0, 1, 1, 2, 3, 4, 5]),
            sales_person_id=rng.choice([None, None, None, 99, -1, 0, 1, 2, 3, 4, 5]),
            tax_amt=rng.choice([0, 10, "-7.77", "0.0001", "1234567.8901"]),
            freight=rng.choice([0, 1, "0.0003"]),
            online_order_flag=rng.random() < 0.7,
            order_comment=rng.choice([None, "\U0001d4b5" * 128, "c" * 129]),
        )
        for _ in range(300 if order_index == 1 else rng.choice([0, 1, 2, 2, 3, 6])):
            builder.line(
                rng.choice([order_id] * 30 + [424242]),
                rng.choice(amounts[:-1] if order_index % 50 else amounts),
                product_id=rng.choice([0, rng.randrange(32), rng.randrange(32)]),
                order_qty=rng.choice([1, 1, 2, -1, 0, 300]),
                unit_price=rng.choice([0, "19.99"]),
                unit_price_discount=rng.choice([0, 0, "0.1"]),
                modified_date=random_ts,
            )


def _add_edge_case_changes(builder: SourceBuilder, rng: random.Random) -> None:
    invalid_cases = [
        {"sub_total": None},
        {"order_date": None},
        {"order_comment": "c" * 129},
    ]
    edge_cases = [
        {"territory_id": None},
        {"territory_id": 99},
        {"order_comment": "\U0001d4b5" * 128},
    ]
    for change_seq in rng.sample(range(-50, 10**6), 300):
        commit_ts = datetime(2015, 3, 8) + timedelta(minutes=rng.randrange(600))
        delay = timedelta(seconds=rng.choice([-5, 5, 3600, 3600.000001, 10**7]))
        values = {
            "commit_ts": commit_ts,
            "arrival_ts": commit_ts + delay,
            "order_date": datetime(2015, 1, rng.randrange(1, 4), 23, 30),
            "territory_id": rng.randrange(4),
            "sub_total": rng.choice([10, "-0.0001", "99.99"]),
        }
        values |= rng.choice([*invalid_cases, *edge_cases, *[{}] * 10])
        order_id = rng.choice([7, rng.randrange(40), rng.randrange(30) * 2**40])
        builder.change(
            change_seq, rng.choice([*"IIIIUUUUDD", "u", "I ", ""]), order_id, **values
        )


def _arrow_type(field: Field) -> tuple[pa.DataType, object]:
    if field.type.startswith("decimal"):
        return pa.decimal128(*map(int, re.findall(r"\d+", field.type))), 0
    return _TYPES[field.type]


def _value(field: Field, values: dict) -> object:
    value = values.get(field.name, _arrow_type(field)[1] if field.required else None)
    if value is not None and field.type.startswith("decimal"):
        return Decimal(value)
    if isinstance(value, str) and field.type == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return value
