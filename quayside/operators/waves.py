"""Split a backlog into consecutive batches (waves) for sequential or concurrent loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

WAVES = 3
WAVE = "wave_no"


def assign_waves(df: DataFrame, column: str, num_waves: int = WAVES) -> DataFrame:
    """Bucket rows into waves by approximate quantiles of ``column``, ascending with nulls first."""
    quantiles = [wave / num_waves for wave in range(1, num_waves + 1)]
    bounds = (
        df.agg(percentile_approx(column, quantiles).cast("array<string>")).first()[0]
        or []
    )
    data_type = df.schema[column].dataType
    exceeded = [
        when(col(column) > lit(b).cast(data_type), 1).otherwise(0) for b in bounds
    ]
    return df.withColumn(WAVE, sum(exceeded[:-1], lit(0)))
