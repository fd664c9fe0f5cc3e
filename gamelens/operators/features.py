"""Feature encoding: genre tokens, frequency indexing, one-hot, assembly and scaling.

Encoders are ``pyspark.ml`` stages.  Fitting an indexer or a scaler is one
distributed aggregation whose small result (the label list, one deviation per slot)
becomes the model; transforming is a projection, so no data rows reach the driver.
Vectors are turned into arrays (``vector_to_array``) at the boundary of a job.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions.tokens import LIST_SEPARATOR, lower_tokens
from gamelens.operators.numbering import number_rows


def tokenize(df: DataFrame, col: str = "genres", out: str = "genre_tokens", sep: str = LIST_SEPARATOR) -> DataFrame:
    """Lower-cased tokens of a list column, empty ones removed, nothing trimmed."""
    return df.withColumn(out, lower_tokens(col, sep))


def explode_tags(df: DataFrame, col: str, out: str) -> DataFrame:
    """One row per array element, other columns kept; null or empty arrays give no rows."""
    return df.select(*[c for c in df.columns if c not in (col, out)], F.explode(col).alias(out))


def frequency_index(df: DataFrame, col: str, index_col: str, freq_col: str = "frequency") -> DataFrame:
    """``col, frequency, index``: 0.0 for the most frequent value, ties by value.

    The same numbering as ``StringIndexer(stringOrderType="frequencyDesc")``.  The values
    are numbered range by range, so very many of them are no load on a single task.
    """
    ranked = number_rows(_frequencies(df, col, freq_col), F.desc(freq_col), F.asc(col), name=index_col)
    return ranked.withColumn(index_col, F.col(index_col).cast("double"))


def _frequencies(df: DataFrame, col: str, freq_col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(freq_col))


def indexer(col: str, out: str, handle_invalid: str = "error") -> StringIndexer:
    """Index strings by descending frequency, ties alphabetical."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def one_hot_encoder(col: str, out: str, drop_last: bool = True, handle_invalid: str = "error") -> OneHotEncoder:
    """k categories give a sparse vector of k-1 slots (the last category is all zeros)."""
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=drop_last, handleInvalid=handle_invalid)


def assembler(cols, out: str, invalid: str = "skip") -> VectorAssembler:
    """Concatenate columns; ``skip`` drops rows with null/NaN, ``keep`` writes NaN."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=invalid)


def scaler(col: str, out: str, with_mean: bool = False) -> StandardScaler:
    """Divide each slot by its sample standard deviation; a constant slot becomes 0."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=with_mean, withStd=True)


def require_categories(labels, minimum: int = 2) -> None:
    """Fail clearly when an indexer saw too few categories for one-hot encoding."""
    if len(labels) < minimum:
        raise ValueError(f"one-hot encoding needs at least {minimum} categories, found {len(labels)}: {list(labels)}")


class FittedOneHot:
    """A fitted frequency indexer followed by a drop-last one-hot encoder.

    The index column is given nominal metadata holding only the number of categories,
    so category text (even an empty string) never becomes an attribute name.  With
    ``handle_invalid="keep"`` a value unseen in fitting gets the extra last index,
    which drop-last encodes as all zeros.
    """

    def __init__(self, indexer_model, encoder_model, index_col: str, num_values: int):
        self.indexer_model = indexer_model
        self.encoder_model = encoder_model
        self.index_col = index_col
        self.num_values = num_values

    @property
    def labels(self) -> list[str]:
        return list(self.indexer_model.labelsArray[0])

    def index(self, df: DataFrame) -> DataFrame:
        meta = {"ml_attr": {"type": "nominal", "num_vals": self.num_values}}
        indexed = self.indexer_model.transform(df)
        return indexed.withColumn(self.index_col, F.col(self.index_col).alias(self.index_col, metadata=meta))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.encoder_model.transform(self.index(df))


def ranked_labels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values, most frequent first, ties in code point order.

    One aggregation; only the category list (one entry per distinct value) reaches the
    driver, as with any fitted indexer.
    """
    return [r[col] for r in _frequencies(df, col, "_n").orderBy(F.desc("_n"), F.asc(col)).collect()]


def fit_one_hot(df: DataFrame, col: str, index_col: str, vec_col: str, handle_invalid: str = "error") -> FittedOneHot:
    """Fit an indexer and a drop-last one-hot encoder on the non-null values of ``col``.

    The indexer numbers values exactly as ``frequency_index`` does.
    """
    present = df.where(F.col(col).isNotNull())
    return one_hot_from_labels(present, col, index_col, vec_col, ranked_labels(present, col), handle_invalid)


def one_hot_from_labels(
    df: DataFrame, col: str, index_col: str, vec_col: str, labels: list[str], handle_invalid: str = "error"
) -> FittedOneHot:
    """An indexer and drop-last one-hot encoder for known ``labels`` (index order).

    Nothing is scanned: the encoder reads the category count from the index column's
    metadata, so it is fitted on no rows of ``df``.
    """
    require_categories(labels)
    idx = StringIndexerModel.from_labels(labels, inputCol=col, outputCol=index_col, handleInvalid=handle_invalid)
    num_values = len(labels) + (1 if handle_invalid == "keep" else 0)
    fitted = FittedOneHot(idx, None, index_col, num_values)
    fitted.encoder_model = one_hot_encoder(index_col, vec_col).fit(fitted.index(df.limit(0)))
    return fitted


def standardize(df: DataFrame, col: str, out: str, with_mean: bool = False) -> DataFrame:
    """Fit a scaler on ``df`` and apply it (no centring by default)."""
    return scaler(col, out, with_mean).fit(df).transform(df)


def as_array(c: str):
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(c), "float64")


def scaled_scalar(df: DataFrame, col: str, out: str, with_mean: bool = False) -> DataFrame:
    """Scale one numeric column by its sample deviation; rows with a null value are dropped.

    Without a deviation (no value, one value or equal values) every result is 0.
    """
    value = F.col(col).cast("double")
    deviation, mean = df.agg(F.stddev_samp(value), F.avg(value)).first()
    centred = value - F.lit(mean) if with_mean and mean is not None else value
    return df.where(F.col(col).isNotNull()).withColumn(out, centred / F.lit(deviation) if deviation else F.lit(0.0))
