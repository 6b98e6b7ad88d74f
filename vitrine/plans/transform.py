"""Build and publish the models, stage by stage."""

import logging
from collections.abc import Callable, Collection
from datetime import UTC, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.concurrency import run_concurrently
from vitrine.errors import BuildError, ModelError, reported_as
from vitrine.models.bronze import COLUMNS
from vitrine.models.catalog import (
    BRONZE,
    BUILD_TIME_COLUMN,
    MODELS,
    SILVER,
    STAGES,
    Tables,
    select_models,
)
from vitrine.operators.coercion import split_malformed
from vitrine.parameters import DEFAULTS, Parameters
from vitrine.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"


class Status(StrEnum):
    """Build outcome of a model. A model is skipped if an upstream model failed or was skipped."""

    REBUILT = "rebuilt"
    FAILED = "failed"
    SKIPPED = "skipped"


def transform(
    warehouse: Warehouse,
    parameters: Parameters = DEFAULTS,
    models: Collection[str] = tuple(MODELS),
    quarantine: bool = False,
) -> Tables:
    """Publish ``models`` (all by default), reading unselected inputs from the warehouse."""
    return publish(
        Tables.from_warehouse(warehouse, parameters), warehouse, models, quarantine
    )


def publish(
    tables: Tables,
    warehouse: Warehouse,
    models: Collection[str],
    quarantine: bool = False,
) -> Tables:
    """Build models from ``tables`` and replace them in the warehouse.

    Models within a stage are built concurrently, and later stages read their persisted output.
    Silver rows get the start time of this call as their build timestamp.

    Args:
        models: Names of the models, layers and tags to build.
        quarantine: Write rows with malformed values, unchanged, to
            ``quarantine.<source>_malformed`` instead of failing on them.

    Returns:
        ``tables``, with the selected models read from the warehouse.

    Raises:
        BuildError: One or more models failed. They and their downstream models keep their previous
            data, and all others have been rebuilt.
    """
    selected = select_models(models)
    build = _BuildRun(warehouse, quarantine)
    for stage in STAGES:
        stage_models = [name for name in selected if name in stage]
        if quarantine and stage is SILVER:
            views = {
                view
                for name in stage_models
                for view in SILVER[name].inputs
                if build.is_sound(view)
            }
            tables = tables.including(
                build.each(sorted(views), partial(build.set_aside, tables))
            )
        tables = tables.including(
            build.each(stage_models, partial(build.replace, tables))
        )
    if failures := [build.failures[name] for name in MODELS if name in build.failures]:
        raise BuildError("; ".join(map(str, failures)), build.statuses) from failures[0]
    return tables


class _BuildRun:
    """Builds models and tracks their statuses for a single ``publish`` call."""

    def __init__(self, warehouse: Warehouse, quarantine: bool) -> None:
        self._warehouse = warehouse
        self._quarantine = quarantine
        self._started = datetime.now(UTC)
        self.statuses: dict[str, Status] = {}
        self.failures: dict[str, ModelError] = {}

    def is_sound(self, name: str) -> bool:
        return self.statuses.get(name, Status.REBUILT) is Status.REBUILT

    def each(
        self, names: list[str], job: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Run ``job`` for each model with no failed or skipped input; return successful results."""
        results = run_concurrently(
            self._warehouse.spark, names, partial(self._attempt, job)
        )
        return {name: df for name, df in results.items() if df is not None}

    def replace(self, tables: Tables, name: str) -> DataFrame:
        model, warehouse = MODELS[name], self._warehouse
        if name in BRONZE:
            (source,) = model.inputs
            return warehouse.replace_view(
                model.schema, name, source, list(COLUMNS[source])
            )
        df = model.build(tables)
        if name in SILVER:
            df = df.withColumn(BUILD_TIME_COLUMN, F.lit(self._started))
        input_dfs = (tables[table] for table in model.inputs)
        origin = warehouse.origin(input_dfs, tables.parameters, self._quarantine)
        return warehouse.replace_table(
            model.schema, name, df, model.date_column, origin
        )

    def set_aside(self, tables: Tables, view: str) -> DataFrame:
        (source,) = BRONZE[view].inputs
        valid_df, malformed_df = split_malformed(tables[view], COLUMNS[source])
        self._warehouse.replace_table(QUARANTINE, f"{source}_malformed", malformed_df)
        return valid_df

    def _attempt(self, job: Callable[[str], DataFrame], name: str) -> DataFrame | None:
        df, status = None, Status.SKIPPED
        if all(map(self.is_sound, MODELS[name].inputs)):
            try:
                with reported_as(ModelError, f"cannot build model {name}"):
                    df, status = job(name), Status.REBUILT
            except ModelError as error:
                self.failures[name], status = error, Status.FAILED
        self.statuses[name] = status
        log.info("model %s: %s", name, status)
        return df
