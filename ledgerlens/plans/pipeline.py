"""The banking model as one chain of plans from raw tables to facts.

:class:`BankingModel` wires raw tables to staging, facts and the calendar.
Nothing runs until a result is written or collected, and no files are left
behind. The rows of a bank fact come from one aggregate over the raw table. Bank
staging tables and facts are cached in the executors, spilling to their disks, as audits and reports
read them many times; ``spark.catalog.clearCache()`` frees them. To share the
model between sessions, store it with ``plans.rebuild``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerlens.operators.typing import Checked
from ledgerlens.plans import model, staging
from ledgerlens.sources.tables import RawTables


class BankingModel:
    """Staging tables, facts and calendar derived from one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    @staticmethod
    def _typed_once(staged: Checked) -> Checked:
        """Cached, so that later plans read typed columns and don't repeat the parsing expressions."""
        return replace(staged, classified=staged.classified.persist())

    @staticmethod
    def _cached(fact: Checked) -> Checked:
        return replace(fact, accepted=fact.rows.persist())

    @cached_property
    def stage_bank_monthly(self) -> Checked:
        return self._typed_once(staging.stage_bank_monthly(self.raw.madis_raw(), self.raw.bank_register()))

    @cached_property
    def stage_bank_quarterly(self) -> Checked:
        return self._typed_once(staging.stage_bank_quarterly(self.raw.adi_quarterly_raw(), self.raw.bank_register()))

    @cached_property
    def stage_rates_monthly(self) -> Checked:
        return staging.stage_rates_monthly(self.raw.rate_monthly_raw())

    @cached_property
    def stage_cpi_monthly(self) -> Checked:
        return staging.stage_cpi_monthly(self.raw.cpi_monthly_raw())

    @cached_property
    def stage_cpi_quarterly(self) -> Checked:
        return staging.stage_cpi_quarterly(self.raw.cpi_quarterly_raw())

    @cached_property
    def dim_date(self) -> DataFrame:
        return model.dim_date(self.spark)

    @cached_property
    def fact_bank_monthly(self) -> Checked:
        return self._cached(model.fact_bank_monthly(self.stage_bank_monthly.rows))

    @cached_property
    def fact_bank_quarterly(self) -> Checked:
        return self._cached(model.fact_bank_quarterly(self.stage_bank_quarterly.rows))

    @cached_property
    def fact_macro_monthly(self) -> Checked:
        return self._cached(model.fact_macro_monthly(
            self.fact_bank_monthly.rows, self.stage_rates_monthly.rows, self.stage_cpi_monthly.rows
        ))

    @cached_property
    def fact_macro_quarterly(self) -> Checked:
        return self._cached(model.fact_macro_quarterly(
            self.fact_bank_quarterly.rows, self.stage_rates_monthly.rows, self.stage_cpi_quarterly.rows
        ))

    @cached_property
    def dim_bank(self) -> DataFrame:
        return self.raw.bank_register()
