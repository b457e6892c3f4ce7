"""Airport and airline catalogues: the reference tables used to validate codes and look up names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.functions import ColumnOrName
from gatelag.functions.numbers import nan_to_null
from gatelag.functions.text import clean_code
from gatelag.operators.columns import alias_columns, require_unique
from gatelag.operators.concurrency import run_in_parallel, map_in_parallel
from gatelag.operators.lookup import Lookup
from gatelag.sources.tables import locate_table, read_table, write_table

CODE_COLUMN = "iata_code"

# (latitude, longitude) overrides for airports whose catalogue coordinates are missing or wrong.
COORDINATE_CORRECTIONS = {
    "ECP": (30.357106, -85.795414),
    "PBG": (44.6509, -73.4681),
    "UST": (29.9592, -81.3398),
}


def clean_airlines(airlines: DataFrame) -> DataFrame:
    return airlines.withColumn(CODE_COLUMN, clean_code(CODE_COLUMN))


def clean_airports(airports: DataFrame) -> DataFrame:
    """Clean the airport codes and apply the coordinate corrections, which override any stored values.

    Adds a ``patched`` column that flags the corrected airports.
    """
    code = F.col(CODE_COLUMN)

    def correct_coordinate(column: str, axis: int) -> Column:
        overrides = (
            F.when(code == airport, coords[axis])
            for airport, coords in COORDINATE_CORRECTIONS.items()
        )
        return F.coalesce(*overrides, nan_to_null(column))

    return airports.withColumn(CODE_COLUMN, clean_code(CODE_COLUMN)).withColumns(
        {
            "latitude": correct_coordinate("latitude", 0),
            "longitude": correct_coordinate("longitude", 1),
            "patched": code.isin(*COORDINATE_CORRECTIONS),
        }
    )


@dataclass(frozen=True)
class Catalogues:
    """Cleaned airport and airline lookup tables."""

    airports: Lookup
    airlines: Lookup

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalogues:
        def read_lookup(name: str) -> Lookup:
            return Lookup.stored(
                read_table(spark, data_dir, name), locate_table(spark, data_dir, name)
            )

        airports, airlines = map_in_parallel(read_lookup, ("airports", "airlines"))
        return cls(airports.view(clean_airports), airlines.view(clean_airlines))

    @classmethod
    def of(cls, airports: DataFrame, airlines: DataFrame) -> Catalogues:
        """Build the catalogues from raw DataFrames, regardless of their source."""
        return cls(
            Lookup.of(clean_airports(airports)), Lookup.of(clean_airlines(airlines))
        )

    def require_unique(self) -> Catalogues:
        """Raise if a catalogue has duplicate codes after cleaning, since joining on them would duplicate flights."""
        airports = self.airports.table.select(
            F.lit("airport").alias("catalogue"), CODE_COLUMN
        )
        airlines = self.airlines.table.select(
            F.lit("airline").alias("catalogue"), CODE_COLUMN
        )
        require_unique(
            airports.unionByName(airlines), "catalogue codes collide once cleaned"
        )
        return self

    def write(self, output_dir: str) -> None:
        """Write both catalogues alongside a curated table so that its directory can be used as a ``data_dir``."""
        run_in_parallel(
            lambda: write_table(self.airports.table, output_dir, "airports"),
            lambda: write_table(self.airlines.table, output_dir, "airlines"),
        )

    def for_column(self, code_column: str) -> Lookup:
        """Return the catalogue referenced by the given flight code column."""
        return self.airlines if code_column == "airline" else self.airports

    def with_airline(self, df: DataFrame) -> DataFrame:
        """Add ``airline_name`` for the code in ``airline``."""
        return self.attach(df, "airline", airline_name="airline")

    def attach(
        self, df: DataFrame, code_column: str, **columns: ColumnOrName
    ) -> DataFrame:
        """Join catalogue columns, given as ``new_name="catalogue column"``, onto ``df`` by ``code_column``."""
        lookup = self.for_column(code_column).view(
            lambda table: table.select(
                *alias_columns({code_column: CODE_COLUMN, **columns})
            )
        )
        return lookup.join(df, [code_column])
