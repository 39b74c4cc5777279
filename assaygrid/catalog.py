"""Measure definitions, measure groups and published field names."""

from dataclasses import dataclass, replace

CATEGORY_HEADER = "Food"
NAME_HEADER = "Specification"
NOTE_HEADER = "Note"

# Maps each row-sum column to the prefix of its derived percentile and z-score columns.
SCORE_PREFIXES = {
    "total": "total",
    "crosslinking_subtotal": "crosslinking",
    "noncrosslinking_subtotal": "noncrosslinking",
}
SUM_COLUMNS = tuple(SCORE_PREFIXES)

# Maps the derived columns of the item table to their field names in published JSON.
SCORE_FIELDS = {
    "total": "Total",
    "total_percentile": "TotalPercentile",
    "total_zscore": "TotalZscore",
    "crosslinking_subtotal": "CrosslinkingSubtotal",
    "crosslinking_percentile": "CrosslinkingPercentile",
    "crosslinking_zscore": "CrosslinkingZscore",
    "noncrosslinking_subtotal": "NonCrosslinkingSubtotal",
    "noncrosslinking_percentile": "NonCrosslinkingPercentile",
    "noncrosslinking_zscore": "NonCrosslinkingZscore",
}

# Cooking methods recognized as item name suffixes, in match order.
COOKING_METHODS = (
    "boiled",
    "caramelized",
    "deep-fried",
    "pan-fried",
    "pasteurized",
    "pickled",
    "raw",
    "roasted",
    "steamed",
    "stewed",
    "stir-fried",
    "UHT",
)


@dataclass(frozen=True)
class Field:
    """A column with its published name and Spark data type."""

    column: str
    name: str
    type: str = "double"


# The leading string fields of an item record, and the fields of a summary record.
NAME_FIELDS = (Field("category", "Category", "string"), Field("food", "Food", "string"))
SUMMARY_FIELDS = (
    Field("cooking_method", "CookingMethod", "string"),
    Field("item_count", "Count", "bigint"),
    Field("avg_total", "AvgTotal"),
    Field("avg_crosslinking_subtotal", "AvgCrosslinkingSubtotal"),
    Field("avg_noncrosslinking_subtotal", "AvgNonCrosslinkingSubtotal"),
)
CENTRALITY_FIELD = Field("food_centrality", "FoodCentrality")


@dataclass(frozen=True)
class Measure:
    """A measured compound. ``presumed`` means its crosslinking flag is only an assumption."""

    column: str
    heading: str
    crosslinking: bool
    presumed: bool = False


@dataclass(frozen=True)
class Catalog:
    """The measures of a study, in summation order."""

    measures: tuple[Measure, ...]

    @property
    def columns(self) -> list[str]:
        """The measure column names."""
        return [measure.column for measure in self.measures]

    @property
    def headings(self) -> list[str]:
        """The measure headers used in source documents."""
        return [measure.heading for measure in self.measures]

    @property
    def required_headings(self) -> list[str]:
        """The headers that a measurement table must contain."""
        return [CATEGORY_HEADER, NAME_HEADER, *self.headings]

    @property
    def groups(self) -> dict[str, list[str]]:
        """The input columns of each row sum."""
        return {
            "total": self.columns,
            "crosslinking_subtotal": [
                m.column for m in self.measures if m.crosslinking
            ],
            "noncrosslinking_subtotal": [
                m.column for m in self.measures if not m.crosslinking
            ],
        }

    @property
    def measure_fields(self) -> tuple[Field, ...]:
        """The measures as published fields."""
        return tuple(
            Field(measure.column, measure.heading) for measure in self.measures
        )

    @property
    def item_fields(self) -> tuple[Field, ...]:
        """The fields of a published item record: names, then scores, then measures."""
        score_fields = (Field(column, name) for column, name in SCORE_FIELDS.items())
        return (*NAME_FIELDS, *score_fields, *self.measure_fields)

    def with_presumptions_flipped(self) -> "Catalog":
        """Return a copy with the crosslinking flag of every presumed measure inverted."""
        return Catalog(
            tuple(
                replace(m, crosslinking=m.crosslinking != m.presumed)
                for m in self.measures
            )
        )


# Nine advanced glycation end-products, measured in mg/kg of food.
GLYCATION_CATALOG = Catalog(
    (
        Measure("cml", "CML", crosslinking=False),
        Measure("cel", "CEL", crosslinking=False),
        Measure("gold", "GOLD", crosslinking=True),
        Measure("g_h1", "G-H1", crosslinking=False),
        Measure("mold", "MOLD", crosslinking=True),
        Measure("mg_h2", "MG-H2", crosslinking=False, presumed=True),
        Measure("mg_h1_3", "MG-H1/3", crosslinking=False, presumed=True),
        Measure("pentosidine", "Pentosidine", crosslinking=True),
        Measure("argpyrimidine", "Argpyrimidine", crosslinking=False),
    )
)
