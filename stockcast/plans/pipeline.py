"""The end-to-end job and the CSV export of backtest results.

``raw_to_scores`` runs the cleaned copies of the raw tables, panel, metrics, features and all
four backtests in one job.  Every stage reads the table the stage before it
wrote, which cuts the lineage at each table: a failure late in the job
recomputes from the last written table, not from the raw files.  Every
write replaces its table through the file committer, so a rerun or a
restart after a stop leaves each table either complete from the new run or
untouched, never doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import features as feat
from stockcast.operators import metrics as met
from stockcast.plans import backtest as bt
from stockcast.plans.cleaning import clean_raw_table
from stockcast.plans.panel import panel_rows, rows_per_product
from stockcast.operators.panel import trim_panel
from stockcast.session import output_path
from stockcast.sources.releases import publish
from stockcast.sources.tables import write_csv

# File stem of each run in the exported CSV names.
RUN_FILES = {
    "Naive": "naive",
    "Seasonal Naive": "seasonal",
    "Moving Average": "moving_average",
    "Naive (2024 Validation)": "naive_internal_validation",
}


def metrics_stage(spark: SparkSession, base_dir: str, prefix: str) -> DataFrame:
    """Write the panel, the rows of products with repeated months, and the metrics of all others."""
    panel = publish(panel_rows(spark, base_dir), f"{prefix}/panel")
    good, rejected = met.split_repeated_dates(trim_panel(panel))
    publish(rejected, f"{prefix}/panel_metrics_rejects")
    return publish(met.add_derived_metrics(good), f"{prefix}/panel_metrics")


def score_stage(spark: SparkSession, metrics: DataFrame, prefix: str) -> dict[str, DataFrame]:
    """Write the predictions of all backtest runs and their scores."""
    preds = publish(bt.all_predictions(metrics.select(bt.KEY, bt.DATE, bt.TARGET)),
                   f"{prefix}/predictions", ["Model"])
    return {
        "predictions": preds,
        "horizon_mape": publish(bt.horizon_mape(preds), f"{prefix}/horizon_mape", ["Model"]),
        "product_mape": publish(bt.product_mape(preds), f"{prefix}/product_mape", ["Model"]),
        "summary": publish(bt.summary(spark, preds), f"{prefix}/summary"),
    }


def raw_to_scores(spark: SparkSession, base_dir: str, prefix: str = "scores") -> dict[str, DataFrame]:
    """Run every stage from the raw tables to the backtest scores; returns the written tables."""
    for table in ("product_parameters", "financial_plan", "measures_train", "measures_test"):
        clean_raw_table(spark, base_dir, table)
    metrics = metrics_stage(spark, base_dir, prefix)
    features = publish(feat.feature_table(metrics), f"{prefix}/feature_table")
    publish(rows_per_product(features), f"{prefix}/rows_per_product")
    return {"panel_metrics": metrics, "feature_table": features, **score_stage(spark, metrics, prefix)}


def raw_to_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model summary at the end of the full job."""
    return raw_to_scores(spark, base_dir)["summary"]


def _move_single_part(spark: SparkSession, folder: str, target: str) -> None:
    """Publish the single CSV part file of ``folder`` as ``target``, replacing an earlier file.

    ``folder`` is the staging folder this run has just written; it is removed
    once its file is published.
    """
    sc = spark.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    hfs = jvm.org.apache.hadoop.fs
    fs = hfs.Path(folder).getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(hfs.Path(folder)) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    options = sc._gateway.new_array(hfs.Options.Rename, 1)
    options[0] = hfs.Options.Rename.OVERWRITE
    hfs.FileContext.getFileContext(hfs.Path(target).toUri(), conf).rename(parts[0], hfs.Path(target), options)
    fs.delete(hfs.Path(folder), True)


def export_backtest_csv(spark: SparkSession, predictions: DataFrame, horizon: DataFrame, product: DataFrame,
                        summary: DataFrame, out_dir: str) -> DataFrame:
    """Write the thirteen CSV files with headers and keys; returns each file's data row count.

    Each file is gathered into one part, which suits these per-run report
    tables, and renamed into place; a rerun replaces the files.
    """
    tables = []
    for model, stem in RUN_FILES.items():
        pick = F.col("Model") == model
        tables += [
            (f"baseline_{stem}_predictions.csv", predictions.filter(pick).orderBy(bt.KEY, bt.DATE)),
            (f"baseline_{stem}_product_mape.csv", product.filter(pick).orderBy(bt.KEY)),
            (f"baseline_{stem}_horizon_mape.csv", horizon.filter(pick).orderBy("horizon")),
        ]
    tables.append(("baseline_model_summary.csv", summary))
    counts = []
    for name, df in tables:
        obs = Observation(name)
        staging = f"{out_dir}/_staging_{name}"
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), staging, single_file=True)
        _move_single_part(spark, staging, f"{out_dir}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "file_name string, rows long")


def backtest_csv_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all backtests, export their results as CSV files and list them."""
    tables = score_stage(spark, metrics_stage(spark, base_dir, "export"), "export")
    out_dir = output_path(spark, "backtest_csv")
    return export_backtest_csv(spark, tables["predictions"], tables["horizon_mape"], tables["product_mape"],
                               tables["summary"], out_dir)
