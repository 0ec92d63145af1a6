"""Feature engineering for the movies table, as pipeline stages that are saved with the model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler

from reelyard.functions.casts import is_finite
from reelyard.functions.sql import sql_call
from reelyard.plans.popularity import distinct_names_sql

# Temporal split: models are trained on films released before this date and evaluated on the rest.
IS_RECENT = "release_date >= DATE'2015-01-01'"

NUM_HASH_FEATURES = 256
CATEGORICAL_COLUMNS = ("genres", "original_language", "belongs_to_collection")
_CATEGORICAL_FEATURES = {
    "genre": distinct_names_sql("genres"),
    "language": "array(original_language)",
    "in_collection": "array(string(belongs_to_collection IS NOT NULL))",
}


def feature_stages(typical_values: Mapping[str, float]) -> list[Transformer]:
    """Build the stages that add the ``features`` vector. They are stateless, so they cannot leak data across a split.

    ``typical_values`` maps each numeric column to a typical value. Each column yields its log ratio to that value and
    a missing-value indicator. Genres, language and collection membership are hashed into binary features.
    """
    numeric_features = {}
    for name, typical_value in typical_values.items():
        is_valid = f"({name} > 0 AND {is_finite(name)}) IS TRUE"
        numeric_features[f"log_{name}"] = (
            f"if({is_valid}, ln({name}) - ln({typical_value}), 0D)"
        )
        numeric_features[f"unknown_{name}"] = f"if({is_valid}, 0D, 1D)"
    tag_exprs = (
        f"transform(nvl({sql}, array()), label -> '{name}=' || nvl(label, ''))"
        for name, sql in _CATEGORICAL_FEATURES.items()
    )
    columns = [
        *(f"{sql} AS {name}" for name, sql in numeric_features.items()),
        f"{sql_call('concat', tag_exprs)} AS tags",
    ]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__"),
        HashingTF(
            inputCol="tags",
            outputCol="tag_slots",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        VectorAssembler(
            inputCols=[*numeric_features, "tag_slots"], outputCol="features"
        ),
    ]
