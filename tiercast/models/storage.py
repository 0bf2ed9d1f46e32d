"""JSON serialization of fitted objects. Loading builds only this package's dataclasses and executes no stored code.

Tables referenced by an object are copied next to its JSON file, so the directory is self-contained and can be moved.
"""

import uuid
from collections.abc import Callable
from dataclasses import fields, is_dataclass, replace
from importlib import import_module

import numpy as np
from pyspark.sql import SparkSession

from tiercast.session import LARGE_VALUE_PARQUET_OPTIONS
from tiercast.sources import files

_PACKAGE = __name__.partition(".")[0]


def encode(value):
    """Convert a fitted object to a JSON-serializable value that ``decode`` can restore exactly."""
    if is_dataclass(value):
        encoded_fields = {
            field.name: encode(getattr(value, field.name)) for field in fields(value)
        }
        return {
            "class": f"{type(value).__module__}.{type(value).__name__}",
            "fields": encoded_fields,
        }
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if isinstance(value, dict):
        return {"items": {key: encode(item) for key, item in value.items()}}
    if isinstance(value, (list, tuple)):
        return [encode(item) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def decode(stored):
    """Deserialize a value produced by ``encode``. Lists are restored as tuples."""
    match stored:
        case {"class": class_path, "fields": encoded_fields}:
            module, _, name = class_path.rpartition(".")
            cls = (
                getattr(import_module(module), name, None)
                if module.startswith(f"{_PACKAGE}.")
                else None
            )
            if not is_dataclass(cls):
                raise ValueError(f"{class_path} is not a storable class")
            return cls(
                **{field: decode(item) for field, item in encoded_fields.items()}
            )
        case {"dtype": dtype, "shape": shape, "values": values}:
            return np.array(values, dtype).reshape(shape)
        case {"items": items}:
            return {key: decode(item) for key, item in items.items()}
        case list():
            return tuple(map(decode, stored))
    return stored


def _map_table_paths(value, map_path: Callable[[str], str]):
    """Return a copy of a fitted object with ``map_path`` applied to each stored table's path."""
    if isinstance(value, files.StoredTable):
        return files.StoredTable(map_path(value.path))
    if is_dataclass(value):
        mapped_fields = {
            field.name: _map_table_paths(getattr(value, field.name), map_path)
            for field in fields(value)
        }
        return replace(value, **mapped_fields)
    return value


def _sibling_path(path: str, name: str) -> str:
    return path[: path.rfind("/") + 1] + name


def save(spark: SparkSession, path: str, artifact) -> None:
    """Write a cleaner, selection, preprocessor or bundle to a new file, created only after its tables are copied."""

    def copy_table(source_path: str) -> str:
        name = f"table-{uuid.uuid4().hex[:12]}.parquet"
        spark.read.parquet(source_path).write.options(
            **LARGE_VALUE_PARQUET_OPTIONS
        ).parquet(_sibling_path(path, name))
        return name

    files.write_json(spark, path, encode(_map_table_paths(artifact, copy_table)))


def load(spark: SparkSession, path: str):
    return _map_table_paths(
        decode(files.read_json(spark, path)), lambda name: _sibling_path(path, name)
    )


def save_and_reload(spark: SparkSession, path: str, artifact):
    """Save an artifact and return the reloaded copy, so this job uses exactly what later jobs will load."""
    save(spark, path, artifact)
    return load(spark, path)
