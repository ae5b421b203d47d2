"""Dataset contracts and mart settings.

A contract declares how one landed entity looks: its columns and types, business
keys, personal-identifier (PHI) columns and the quality rules silver applies. The
contracts ship in ``datasets.yaml`` beside this module; callers can load their own
file or pass a plain dict with the same shape.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Any, Mapping

import yaml
from pyspark.sql import types as T

_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "integer": T.IntegerType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampNTZType(),
}

CORRUPT_COLUMN = "_corrupt_record"
REASON_COLUMN = "quarantine_reason"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str = "string"
    nullable: bool = True
    phi: bool = False

    @property
    def spark_type(self) -> T.DataType:
        try:
            return _TYPES[self.type]
        except KeyError:
            raise ValueError(f"column {self.name!r}: unsupported type {self.type!r}") from None


@dataclass(frozen=True)
class ForeignKey:
    foreign_key: str
    parent_table: str
    parent_key: str


@dataclass(frozen=True)
class EntityContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    business_keys: tuple[str, ...]
    source_format: str = "csv"
    raw_path: str = ""
    silver_path: str = ""
    silver_partition_by: tuple[str, ...] = ()
    quarantine_name: str = ""
    lineage_columns: tuple[str, ...] = ()
    mandatory_columns: tuple[str, ...] = ()
    temporal_checks: tuple[str, ...] = ()
    valid_domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    lifecycle_results: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def phi_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.phi]

    @property
    def time_column(self) -> str | None:
        return self.temporal_checks[0] if self.temporal_checks else None

    @property
    def typed_columns(self) -> dict[str, str]:
        """Columns whose text must parse into a non-string type."""
        return {c.name: c.type for c in self.columns if c.type != "string"}

    def schema(self, lineage: bool = False, corrupt: bool = False) -> T.StructType:
        """Declared schema; optionally with lineage columns and a corrupt-record column."""
        fields = [T.StructField(c.name, c.spark_type, True) for c in self.columns]
        if lineage:
            fields += [T.StructField(c, T.StringType(), True) for c in self.lineage_columns]
        if corrupt:
            fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
        return T.StructType(fields)

    def table_columns(self) -> list[str]:
        """Columns of the landed table: contract columns then lineage columns."""
        return self.column_names + list(self.lineage_columns)


@dataclass(frozen=True)
class MartConfig:
    fact_path: str = "gold/fact_test_order"
    fact_partition_by: tuple[str, ...] = ("order_dt",)
    overdue_days: int = 7
    tat_upper_bound_days: int = 30
    summary_path: str = "gold/health_summary_output"
    summary_partition_by: tuple[str, ...] = ("report_date",)
    fhir_path: str = "gold/fhir_observations"
    dim_employee_path: str = "gold/dim_employee"
    dim_employee_partition_by: tuple[str, ...] = ("statecode",)


def _entity(name: str, spec: Mapping[str, Any]) -> EntityContract:
    rules = spec.get("rules", {}) or {}
    columns = tuple(
        ColumnSpec(
            name=c["name"],
            type=c.get("type", "string"),
            nullable=bool(c.get("nullable", True)),
            phi=bool(c.get("phi", c.get("phi_mask", False))),
        )
        for c in spec["schema"]
    )
    for c in columns:
        c.spark_type  # validate the declared type early
    names = {c.name for c in columns}
    keys = tuple(spec.get("business_keys", ()))
    for k in keys + tuple(rules.get("mandatory_columns", ())) + tuple(rules.get("temporal_checks", ())):
        if k not in names:
            raise ValueError(f"{name}: rule names unknown column {k!r}")
    fks = tuple(ForeignKey(**fk) for fk in rules.get("referential_integrity", ()) or ())
    lifecycle = (rules.get("lifecycle") or {}).get("results_table")
    return EntityContract(
        name=name,
        columns=columns,
        business_keys=keys,
        source_format=spec.get("source_format", "csv"),
        raw_path=spec.get("raw_path", f"bronze/{name}"),
        silver_path=spec.get("silver_path", f"silver/{name}"),
        silver_partition_by=tuple(spec.get("silver_partition_by", ())),
        quarantine_name=spec.get("quarantine_name", f"quarantine_{name}"),
        lineage_columns=tuple(spec.get("lineage_columns", ())),
        mandatory_columns=tuple(rules.get("mandatory_columns", ())),
        temporal_checks=tuple(rules.get("temporal_checks", ())),
        valid_domains={k: tuple(v) for k, v in (rules.get("valid_domains") or {}).items()},
        foreign_keys=fks,
        lifecycle_results=lifecycle,
    )


def _marts(spec: Mapping[str, Any]) -> MartConfig:
    fact = spec.get("fact_test_order", {}) or {}
    summ = spec.get("health_summary", {}) or {}
    fhir = spec.get("fhir_observations", {}) or {}
    dim = spec.get("dim_employee", {}) or {}
    d = MartConfig()
    return MartConfig(
        fact_path=fact.get("target_path", d.fact_path),
        fact_partition_by=tuple(fact.get("partition_by", d.fact_partition_by)),
        overdue_days=int(fact.get("overdue_days_threshold", d.overdue_days)),
        tat_upper_bound_days=int(fact.get("tat_upper_bound_days", d.tat_upper_bound_days)),
        summary_path=summ.get("target_path", d.summary_path),
        summary_partition_by=tuple(summ.get("partition_by", d.summary_partition_by)),
        fhir_path=fhir.get("target_path", d.fhir_path),
        dim_employee_path=dim.get("target_path", d.dim_employee_path),
        dim_employee_partition_by=tuple(dim.get("partition_by", d.dim_employee_partition_by)),
    )


@dataclass(frozen=True)
class Catalog:
    entities: Mapping[str, EntityContract]
    marts: MartConfig

    def __getitem__(self, name: str) -> EntityContract:
        return self.entities[name]


def catalog_from_dict(doc: Mapping[str, Any]) -> Catalog:
    entities = {name: _entity(name, spec) for name, spec in (doc.get("datasets") or {}).items()}
    for e in entities.values():
        for fk in e.foreign_keys:
            if fk.parent_table not in entities:
                raise ValueError(f"{e.name}: unknown parent table {fk.parent_table!r}")
    return Catalog(entities=entities, marts=_marts(doc.get("gold_marts") or {}))


def load_catalog(path: str | Path | None = None) -> Catalog:
    """Load contracts from a YAML file; the bundled ``datasets.yaml`` by default."""
    if path is None:
        return _default_catalog()
    with open(path, encoding="utf-8") as fh:
        return catalog_from_dict(yaml.safe_load(fh))


@lru_cache(maxsize=1)
def _default_catalog() -> Catalog:
    with open(Path(__file__).with_name("datasets.yaml"), encoding="utf-8") as fh:
        return catalog_from_dict(yaml.safe_load(fh))


def contract(name: str) -> EntityContract:
    """The bundled contract of one entity."""
    return _default_catalog()[name]
