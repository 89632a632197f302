"""Pure-Python reference implementation of CSV parsing and loading, used to verify the Spark jobs."""

import csv
import io
import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pandas._libs.parsers import STR_NA_VALUES

from cartloom import schema
from tests.support import read_rows

_INTEGER_LIMITS = {schema.SMALLINT: 2**15, schema.INT: 2**31}


@dataclass
class Record:
    table: schema.Table
    source: dict
    is_malformed: bool = False
    texts: dict = field(default_factory=dict)
    values: dict = field(default_factory=dict)

    @property
    def file(self) -> tuple[str, str]:
        return self.table.name, self.source["file_name"]

    @property
    def invalid_columns(self) -> list[str]:
        return [name for name in self.texts if self.values[name] is None]

    @property
    def fault(self) -> str | None:
        if self.is_malformed:
            return "malformed"
        if self.invalid_columns:
            return "invalid"
        return "missing" if set(self.table.required_columns) - set(self.texts) else None

    @property
    def key(self) -> tuple | None:
        key = tuple(self.values.get(name) for name in self.table.key)
        return key if key and None not in key else None


def split(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text, newline="")), None) or [""]


def parse_field(text: str, data_type: str):
    """Parse a non-null field as ``data_type``, returning None if it is invalid."""
    if data_type == schema.TEXT:
        return text
    if data_type == schema.STATE:
        return None if text[2:].strip(" ") else text[:2]
    if data_type in (schema.DATE, schema.TIME):
        if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
            return None
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return timestamp.date() if data_type == schema.DATE else timestamp
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    if data_type == schema.DOUBLE:
        return float(text) if math.isfinite(float(text)) else None
    if abs(float(text)) > 1e12:
        return None
    rounding_unit = Decimal("0.01" if data_type == schema.MONEY else "1")
    number = (
        Decimal(text if float(text) else 0).quantize(rounding_unit, ROUND_HALF_UP) + 0
    )
    if data_type == schema.MONEY:
        return number if abs(number) < 10**8 else None
    return (
        int(number)
        if -_INTEGER_LIMITS[data_type] <= number < _INTEGER_LIMITS[data_type]
        else None
    )


def read_records(data_dir: str) -> list[Record]:
    """Read and parse the non-blank CSV records of all source tables, ordered by ``record_id``."""
    tables = {table.name: table for table in schema.SOURCE_TABLES}
    records = []
    for row in sorted(
        read_rows(data_dir, schema.CSV_RECORDS), key=lambda row: row["record_id"]
    ):
        if row["entity"] not in tables or not row["record_text"].strip(" "):
            continue
        record = Record(tables[row["entity"]], row)
        dtypes = {column.name: column.kind for column in record.table.fields}
        header = split(row["header_line"].removeprefix("\ufeff"))
        fields = split(row["record_text"])
        record.is_malformed = len(fields) > len(header) or len(
            set(header) & set(dtypes)
        ) < len(header)
        if not record.is_malformed:
            raw_fields = zip(header, fields, strict=False)
            record.texts = {
                name: text for name, text in raw_fields if text not in STR_NA_VALUES
            }
            record.values = {
                name: parse_field(text, dtypes[name])
                for name, text in record.texts.items()
            }
        records.append(record)
    return records


class Database:
    """In-memory database that stores each raw table as a list of rows."""

    def __init__(
        self, data_dir: str | None = None, exported: Iterable[schema.Table] = ()
    ):
        self.rows = defaultdict(
            list, {table: read_rows(data_dir, table) for table in exported}
        )
        self.appended = defaultdict(list)

    def load_files(
        self, records: list[Record], tables=schema.SOURCE_TABLES
    ) -> list[tuple]:
        """Load each file atomically and return one report tuple per file.

        Each tuple holds the entity, file name, record count, whether the file was loaded,
        inserted row count and repaired category count.
        """
        report = []
        for table in tables:
            seen_keys, parent_keys = self._keys(table), self._parent_keys(table)
            for file in sorted(
                {record.file for record in records if record.table == table}
            ):
                file_records = [record for record in records if record.file == file]
                keys = [record.key for record in file_records if record.key]
                has_duplicates = len(set(keys) - seen_keys) < len(keys)
                seen_keys.update(keys)
                is_valid = not any(
                    r.fault or _violates_foreign_key(r, parent_keys)
                    for r in file_records
                )
                should_load = is_valid and not has_duplicates
                n_repaired = (
                    sum(self._insert(r, parent_keys) for r in file_records)
                    if should_load
                    else 0
                )
                report.append(
                    (
                        *file,
                        len(file_records),
                        should_load,
                        len(file_records) * should_load,
                        n_repaired,
                    )
                )
        return report

    def load_records(self, records: list[Record]) -> list[tuple[Record, str]]:
        """Insert valid records and return the rejected ones with their rejection reasons."""
        rejected = []
        for table in schema.SOURCE_TABLES:
            seen_keys = self._keys(table)
            parent_keys = self._parent_keys(table)
            for record in (record for record in records if record.table == table):
                reason = record.fault
                if not reason and record.key:
                    reason = "duplicate_key" if record.key in seen_keys else None
                    seen_keys.add(record.key)
                if reason or _violates_foreign_key(record, parent_keys):
                    rejected.append((record, reason or "orphan"))
                else:
                    self._insert(record, parent_keys)
        return rejected

    def _keys(self, table: schema.Table) -> set[tuple]:
        return {tuple(row[name] for name in table.key) for row in self.rows[table]}

    def _parent_keys(self, table: schema.Table) -> dict[schema.ForeignKey, set]:
        return {fk: self._keys(fk.parent) | {(None,)} for fk in table.foreign_keys}

    def _insert(self, record: Record, parent_keys: dict) -> bool:
        row = {name: record.values.get(name) for name in record.table.columns}
        repaired_cols = [
            fk.column for fk in parent_keys if (row[fk.column],) not in parent_keys[fk]
        ]
        row |= dict.fromkeys(repaired_cols)
        self.rows[record.table].append(row)
        self.appended[record.table].append((*row.values(), bool(repaired_cols)))
        return bool(repaired_cols)


def _violates_foreign_key(record: Record, parent_keys: dict) -> bool:
    enforced_fks = (fk for fk in parent_keys if not fk.repair)
    return any(
        (record.values[fk.column],) not in parent_keys[fk] for fk in enforced_fks
    )
