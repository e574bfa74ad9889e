"""Synthetic data for exercises, load tests and sharing. Each random draw depends only on the seed and the row ID."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.draws import DEFAULT_SEED, SeededRandom
from tallyloom.functions.formulas import line_total
from tallyloom.operators.columns import update_where
from tallyloom.operators.ordering import Ordered
from tallyloom.operators.signals import ar_filter

# Fake labels with deliberately inconsistent casing and whitespace.
_CITIES = (" Marrowby ", "quillhaven", " TESSADOR", "Undermoor ")
_PRODUCTS = ("Kettle ", " lantern", "TOASTER", "Blender")

# Value distributions and injected data quality errors for dirty orders.
_QUANTITIES = (1.0, 2.0, 3.0, 5.0, None)
_QUANTITY_PROBABILITIES = (0.5, 0.2, 0.1, 0.1, 0.1)
_DISCOUNTS = (0.0, 0.1, 0.2, None)
_RATINGS = (-1, 0, 3, 4, 5, 8)
_WRONG_TOTAL_PROBABILITY = 0.02
_WRONG_TOTAL_EXCESS = 500

_CATEGORIES = ("home", "business", "factory")

_CONSONANTS = "bdfghklmnprstvz"
_VOWELS = "aeiou"
_COMPANY_SUFFIXES = (
    "Works",
    "Foods",
    "Logistics",
    "Textiles",
    "Metals",
    "Trading",
    "Farms",
    "Systems",
)
_STREET_SUFFIXES = ("Street", "Road", "Lane", "Avenue", "Square", "Terrace")

# Projection of a unit magnetic field onto a phone's three axes, per-axis noise, and appliance spike amplitude.
_AXIS_WEIGHTS = {"field_x": 0.5, "field_y": 0.5, "field_z": 0.7}
_AXIS_NOISE = 2.0
_SPIKE_AMPLITUDE = 200.0


def synth_orders(ids_df: DataFrame, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one dirty order per ID: duplicate order IDs, inconsistent labels, NULLs, invalid ratings, wrong totals."""
    rng = SeededRandom(id_col, seed)
    n_order_ids = max(1, (4 * ids_df.count() + 4) // 5)
    order_date = F.make_date(
        F.lit(2026),
        rng.integer("month", 1, 12).cast("int"),
        rng.integer("day", 1, 27).cast("int"),
    )
    orders_df = ids_df.select(
        id_col,
        rng.integer("order", 1000, 999 + n_order_ids).alias("order_id"),
        order_date.cast("string").alias("order_date"),
        rng.choice("city", _CITIES).alias("city"),
        rng.choice("product", _PRODUCTS).alias("product"),
        rng.choice("quantity", _QUANTITIES, _QUANTITY_PROBABILITIES).alias("quantity"),
        rng.uniform("price", 10, 2000).alias("price"),
        rng.choice("discount", _DISCOUNTS).alias("discount"),
        rng.choice("rating", _RATINGS).cast("bigint").alias("rating"),
    ).withColumn("total", line_total("quantity", "price", "discount"))
    has_wrong_total = rng.uniform("fault") < _WRONG_TOTAL_PROBABILITY
    return update_where(
        orders_df, has_wrong_total, "total", F.col("total") + _WRONG_TOTAL_EXCESS
    )


def _generate_fake_name(
    rng: SeededRandom, stream_name: str, n_syllables: int
) -> Column:
    """Generate a capitalised, pronounceable word. Each syllable multiplies the number of possible words by 75."""
    syllables = "".join(
        consonant + vowel for consonant in _CONSONANTS for vowel in _VOWELS
    )
    capitalised = "".join(
        consonant.upper() + vowel for consonant in _CONSONANTS for vowel in _VOWELS
    )
    starts = [
        2 * rng.integer(f"{stream_name}{i}", 0, len(syllables) // 2 - 1).cast("int") + 1
        for i in range(n_syllables)
    ]
    return F.concat(
        *[
            F.substring(F.lit(syllables if i else capitalised), start, 2)
            for i, start in enumerate(starts)
        ]
    )


def synth_entities(
    ids_df: DataFrame, id_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a fake ``full_name``, ``company``, ``email`` and ``address`` per ID. Email domains end in ``.example``."""
    rng = SeededRandom(id_col, seed)
    syllable_counts = {"_given": 2, "_family": 3, "_firm": 3, "_street": 3, "_town": 3}
    names_df = ids_df.select(
        id_col,
        *[
            _generate_fake_name(rng, name, n).alias(name)
            for name, n in syllable_counts.items()
        ],
    )
    street = F.concat_ws(
        " ",
        rng.integer("house", 1, 299),
        "_street",
        rng.choice("road", _STREET_SUFFIXES),
    )
    return names_df.select(
        id_col,
        F.concat_ws(" ", "_given", "_family").alias("full_name"),
        F.concat_ws(" ", "_firm", rng.choice("trade", _COMPANY_SUFFIXES)).alias(
            "company"
        ),
        F.expr("lower(_given || '.' || _family || '@' || _firm || '.example')").alias(
            "email"
        ),
        F.concat_ws(", ", street, "_town").alias("address"),
    )


def synth_loads(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add three independent random load columns: uniform ``consumption``, ``normal_load`` and ``exponential_load``."""
    rng = SeededRandom(id_col, seed)
    return df.withColumns(
        {
            "consumption": rng.integer("consumption", 1000, 5000).cast("int"),
            "normal_load": rng.normal("normal_load", 500.0, 100.0),
            "exponential_load": rng.exponential("exponential_load", 500.0),
        }
    )


def synth_readings(
    series: Ordered, id_col: str, alpha: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add uniform ``power_kw``, ``temperature_c`` and ``category``, and an AR(1) ``drift`` with coefficient ``alpha``."""
    rng = SeededRandom(id_col, seed)
    with_drift = ar_filter(
        series.with_columns({"_noise": rng.normal("noise")}), "_noise", "drift", alpha
    )
    synthetic_cols = {
        "power_kw": rng.uniform("power", 0.5, 10.0),
        "temperature_c": rng.uniform("temperature", -10.0, 35.0),
        "category": rng.choice("category", _CATEGORIES),
    }
    return with_drift.table().drop("_noise").withColumns(synthetic_cols)


def synth_field(
    df: DataFrame,
    key: Column,
    location_col: str,
    profiles: Mapping[str, tuple[float, float, float]],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add three magnetometer axes. ``profiles`` maps each location to (mean strength, stddev, spike probability)."""
    rng = SeededRandom(key, seed)
    profile_map = F.map_from_arrays(
        F.lit(list(profiles)),
        F.array(*[F.lit(list(profile)) for profile in profiles.values()]),
    )
    profile = F.try_element_at(profile_map, F.col(location_col))
    spike = F.when(rng.uniform("spike") < profile[2], _SPIKE_AMPLITUDE).otherwise(0.0)
    strength_df = df.withColumn(
        "_strength", rng.normal("strength", profile[0], profile[1]) + spike
    )
    axis_cols = {
        axis: rng.normal(axis, F.col("_strength") * weight, _AXIS_NOISE)
        for axis, weight in _AXIS_WEIGHTS.items()
    }
    return strength_df.withColumns(axis_cols).drop("_strength")
