"""The warehouse context a job runs in.

A :class:`Warehouse` knows where the raw tables are (``raw_dir``), where the
job may write (``root``, a fresh folder below the shared checkpoint root
unless given) and the build time stamped on rows.  It stages feeds lazily,
writes the company id map once, and builds the marts on demand.  Below a given
root, the marts that questions read are kept for the next question.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import marts as M
from tickvault.operators.keys import IdMap, write_extended_map, write_new_map
from tickvault.operators.staging import LINEAGE, enforce_contract, stage
from tickvault.operators.storage import read_table
from tickvault.session import configure, scratch_dir
from tickvault.sources import calendar as cal
from tickvault.sources.raw import MARKET_FEEDS, RAW_FEEDS, read_raw

STATEMENT_FEEDS = {
    "fact_income_statement": "income_stmt",
    "fact_balance_sheet": "balance_sheet_stmt",
    "fact_cash_flow": "cash_flow_stmt",
}
LAYERS = ("staging", "marts", "seeds", "tests", "_staging")


class Warehouse:
    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None, run_ts=None):
        self.spark = configure(spark)
        self.raw_dir = raw_dir
        self.keeps_marts = root is not None
        self.root = (root or scratch_dir(spark, "warehouse")).rstrip("/")
        self.run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self._raw_override: dict = {}
        self._landed: dict = {}
        self._staged_override: dict = {}
        self._ids: IdMap | None = None

    # -- locations -----------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # -- raw and staging -----------------------------------------------------
    def use_raw(self, feed: str, df: DataFrame) -> None:
        """Substitute a raw table (e.g. a copy that jobs append to)."""
        self._raw_override[feed] = df

    def landing_path(self, feed: str) -> str:
        """Folder that landed batches of ``feed`` are appended to."""
        return self.path("raw", feed)

    def raw(self, feed: str) -> DataFrame:
        """The raw table: the base files plus every batch landed into this warehouse."""
        if feed in self._raw_override:
            return self._raw_override[feed]
        base = read_raw(self.spark, self.raw_dir, feed)
        if feed not in self._landed:
            self._landed[feed] = read_table(self.spark, self.landing_path(feed)) is not None
        if not self._landed[feed]:
            return base
        landed = self.spark.read.parquet(self.landing_path(feed))
        return base.unionByName(landed.select(*base.columns))

    def mark_landed(self, feed: str) -> None:
        """Record that batches were appended to ``feed``'s landing folder."""
        self._landed[feed] = True

    def use_staged(self, feed: str, df: DataFrame) -> None:
        """Substitute a staged feed, lineage columns included (e.g. one stored without its bad records)."""
        self._staged_override[feed] = df

    def staged(self, feed: str, lineage: bool = False) -> DataFrame:
        if feed in self._staged_override:
            df = self._staged_override[feed]
            return df if lineage else df.drop(*LINEAGE)
        df = stage(self.raw(feed), feed, lineage=lineage)
        if not lineage:
            enforce_contract(df, feed)
        return df

    # -- company ids ---------------------------------------------------------
    def id_map_path(self) -> str:
        return self.path("staging", "company_id_map")

    def ids(self) -> IdMap:
        """The id map (first build written on first use, then read back)."""
        if self._ids is None:
            existing = read_table(self.spark, self.id_map_path())
            if existing is None:
                existing = write_new_map(self.spark, self.staged("company_profile"), self.id_map_path(), self.run_ts)
            self._ids = IdMap(existing)
        return self._ids

    def extend_ids(self) -> IdMap:
        """Extend the stored map with new profile symbols (a first run when absent)."""
        df = write_extended_map(self.spark, self.staged("company_profile"), self.id_map_path(), self.run_ts)
        self._ids = IdMap(df)
        return self._ids

    # -- dimensions ------------------------------------------------------------
    def calendar(self, start=cal.DEFAULT_START, end=cal.DEFAULT_END) -> DataFrame:
        seed = cal.calendar_seed_roundtrip(
            cal.build_calendar(self.spark, start, end), self.path("seeds", "dates")
        )
        return cal.stage_calendar(seed)

    def dim_company(self) -> DataFrame:
        return M.dim_company(self.staged("company_profile"), self.ids(), self.run_ts)

    def dim_company_latest(self, columns=None) -> DataFrame:
        """One row per company id; with ``columns``, only those beside the id."""
        def build(columns=columns):
            return M.dim_company_latest(self.staged("company_profile", lineage=True), self.ids(), self.run_ts, columns)

        if not self.keeps_marts:
            return build()
        kept = self.kept("dim_company_latest", ("company_profile",), lambda: build(None))
        return kept.select("id", *columns) if columns else kept

    # -- kept marts --------------------------------------------------------------
    def kept(self, name: str, feeds, build) -> DataFrame:
        """A mart stored below a given root, built once for each state of its raw tables.

        Raw tables only grow, so their row counts and highest ids name their
        state; reading those touches no JSON.  New company symbols get their
        ids before a build.  Earlier states stay on disk.
        """
        state = []
        for feed in dict.fromkeys(("company_profile", *feeds)):
            rows, top = self.raw(feed).agg(F.count(F.lit(1)), F.max("id")).first()
            state.append(f"{rows}.{top or 0}")
        path = self.path("marts", f"{name}-by-state/{'-'.join(state)}")
        if read_table(self.spark, path) is None:
            self.extend_ids()
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def lasting(self, name: str, build, rebuild: bool = False) -> DataFrame:
        """A mart built once below the root and then read as it is, without a look at the raw tables.

        A note written after the mart says that it is whole; without one, the mart is built anew.
        """
        path, note = self.path("marts", f"lasting/{name}"), self.path("_meta", f"lasting/{name}")
        if rebuild or read_table(self.spark, note) is None:
            build().write.mode("overwrite").parquet(path)
            self.spark.createDataFrame([(name, self.run_ts)], "name string, built_at timestamp_ntz").write.mode("overwrite").parquet(note)
        return self.spark.read.parquet(path)

    # -- facts -----------------------------------------------------------------
    def fact(self, name: str, lineage: bool = False) -> DataFrame:
        builders = {
            "fact_dividends": ("company_dividends", M.fact_dividends),
            "fact_earnings": ("earnings_reports", M.fact_earnings),
            "fact_splits": ("stock_splits", M.fact_splits),
            "fact_income_statement": ("income_stmt", M.fact_income_statement),
            "fact_balance_sheet": ("balance_sheet_stmt", M.fact_balance_sheet),
            "fact_cash_flow": ("cash_flow_stmt", M.fact_cash_flow),
        }
        if name == "fact_market_quotes":
            return M.fact_market_quotes(
                self.staged("stock_quotes"), self.staged("price_changes"), self.staged("shares_float"),
                self.ids(), self.run_ts,
            )
        feed, build = builders[name]
        return build(self.staged(feed, lineage=lineage), self.ids(), self.run_ts, lineage=lineage)

    def market_latest(self, columns=None) -> DataFrame:
        """Market snapshot, one row per (id, date_key), the latest load of each feed winning.

        With ``columns``, only those beside the key.
        """
        wanted = ["id", "date_key", *columns] if columns else M.FACT_MARKET_COLUMNS

        def build(wanted=wanted):
            staged = [self.staged(feed, lineage=True) for feed in MARKET_FEEDS]
            return M.fact_market_quotes_latest(*staged, self.ids(), self.run_ts, wanted)

        if not self.keeps_marts:
            return build()
        return self.kept("market_latest", MARKET_FEEDS, lambda: build(M.FACT_MARKET_COLUMNS)).select(*wanted)

    def latest_statements(self, name: str, columns=None) -> DataFrame:
        """A statement fact, one row per (id, year, quarter), the latest load winning.

        With ``columns``, only those beside the key.
        """
        def build(columns=columns):
            return M.latest_statement_rows(self.fact(name, lineage=True), columns)

        if not self.keeps_marts:
            return build()
        kept = self.kept(f"{name}_latest", (STATEMENT_FEEDS[name],), lambda: build(None))
        return kept.select("id", "year", "quarter", *columns) if columns else kept

    def all_staged_date_keys(self) -> DataFrame:
        """``feed, date_key`` of every staged feed that carries a business date."""
        parts = [
            self.staged(feed).select(F.lit(feed).alias("feed"), "date_key")
            for feed in RAW_FEEDS
            if feed != "company_profile"
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
