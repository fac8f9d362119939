"""Turn raw session features into a model vector, inside a Spark ML pipeline.

Raw features carry NULL numbers (pageviews), empty strings (country) and
categories that first appear after training. The encoder:

* casts numbers to double and fills NULLs with the training mean (`Imputer`
  truncates means on integer columns, hence the cast);
* prefixes every category and gives NULL its own token, because
  `StringIndexer` rejects the empty string;
* indexes categories in alphabetical order with an extra slot for unseen ones
  (`handleInvalid="keep"`) and one-hot encodes them, so trees and linear
  models both get bounded-width input;
* assembles one `features` vector.

Fitted on training rows only and saved with the model, so scoring jobs see
exactly the training encoding.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    ImputerModel,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)

NULL_TOKEN = "<null>"
CATEGORY_PREFIX = "v:"


def _num(name: str) -> str:
    return f"_num_{name}"


def _cat(name: str) -> str:
    return f"_cat_{name}"


def encoder_stages(numeric: list[str], categorical: list[str], scale: bool = False,
                   output: str = "features") -> list:
    """Pipeline stages that add `output` (a vector) from the named raw columns."""
    casts = [f"CAST(`{c}` AS DOUBLE) AS `{_num(c)}`" for c in numeric]
    tokens = [
        f"coalesce(concat('{CATEGORY_PREFIX}', CAST(`{c}` AS STRING)), '{NULL_TOKEN}') AS `{_cat(c)}`"
        for c in categorical
    ]
    stages: list = [SQLTransformer(statement=f"SELECT *, {', '.join(casts + tokens)} FROM __THIS__")]
    inputs: list[str] = []
    if numeric:
        filled = [f"_filled_{c}" for c in numeric]
        stages.append(Imputer(strategy="mean", inputCols=[_num(c) for c in numeric], outputCols=filled))
        inputs += filled
    if categorical:
        indexed = [f"_idx_{c}" for c in categorical]
        onehot = [f"_oh_{c}" for c in categorical]
        stages.append(StringIndexer(
            inputCols=[_cat(c) for c in categorical], outputCols=indexed,
            handleInvalid="keep", stringOrderType="alphabetAsc",
        ))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep",
                                    dropLast=True))
        inputs += onehot
    if scale:
        stages.append(VectorAssembler(inputCols=inputs, outputCol="_raw_features", handleInvalid="error"))
        stages.append(StandardScaler(inputCol="_raw_features", outputCol=output, withMean=True, withStd=True))
    else:
        stages.append(VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="error"))
    return stages


def feature_encoder(numeric: list[str], categorical: list[str], scale: bool = False) -> Pipeline:
    """An unfitted encoder pipeline producing `features`."""
    return Pipeline(stages=encoder_stages(numeric, categorical, scale))


def unjoined_columns(encoder: PipelineModel) -> tuple[list[str], list[str]]:
    """The columns that a fitted encoder adds before it joins them to a vector: filled numbers, and category indices."""
    numbers = [c for stage in encoder.stages if isinstance(stage, ImputerModel) for c in stage.getOutputCols()]
    categories = [c for stage in encoder.stages if isinstance(stage, StringIndexerModel) for c in stage.getOutputCols()]
    return numbers, categories
