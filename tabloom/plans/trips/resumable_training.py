"""Resumable, checkpointed training of the network on label-encoded features."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabloom.features.persistence import load_pipeline, save_pipeline
from tabloom.features.stages import chain, fit_transform
from tabloom.jobs import job
from tabloom.models.network.model import NetworkModel
from tabloom.models.network.training import Progress, network_trainer
from tabloom.operators.sizing import create_local_dataframe
from tabloom.operators.splits import HELD_OUT
from tabloom.plans.trips import networks, recipes
from tabloom.plans.trips.tables import LABEL, build_holdout_condition, read_trips
from tabloom.session import run_concurrently
from tabloom.sources.outputs import JobOutput
from tabloom.sources.storage import Location, resolve_location
from tabloom.sources.versions import VersionedFolder

FIRST_ATTEMPT_EPOCHS = 10


@job
def trip_training_resume(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train for ten epochs, resume from the checkpoint to finish, and return per-epoch metrics.

    A rerun on the same output folder trains only the remaining epochs. The final pipeline is
    published as a version of ``model``.
    """
    run_folder = resolve_location(spark, output_dir, "trip_training_resume")
    resume_training(spark, input_dir, run_folder, last_epoch=FIRST_ATTEMPT_EPOCHS)
    final_progress = resume_training(spark, input_dir, run_folder)
    _publish_model(final_progress, run_folder)
    rows = [
        (
            epoch["epoch_no"],
            epoch["attempt"],
            epoch["train_loss"],
            epoch["held_out_loss"],
            100 * epoch["held_out_accuracy"],
        )
        for epoch in final_progress.history
    ]
    return create_local_dataframe(
        spark,
        rows,
        "epoch_no int, attempt int, "
        "train_loss double, held_out_loss double, held_out_accuracy double",
    )


def resume_training(
    spark: SparkSession,
    input_dir: str,
    run_folder: Location,
    last_epoch: int = networks.LABELS.epochs,
) -> Progress:
    """Run one training attempt, from the last complete checkpoint up to `last_epoch`.

    Weights, optimiser state and history are checkpointed after every epoch. Given the same tables
    and number of cores, the metrics match those of an uninterrupted run.
    """
    checkpoint_folder = run_folder / "epochs"
    checkpoint = Progress.load(checkpoint_folder)
    if checkpoint and len(checkpoint.history) >= last_epoch:
        return checkpoint

    trips = read_trips(spark, input_dir)
    features, is_holdout = run_concurrently(
        spark,
        lambda: _features(trips, run_folder),
        lambda: build_holdout_condition(
            recipes.CLEANING_VALIDATION_RULE.transform(trips)
        ),
    )
    settings = replace(networks.LABELS, epochs=last_epoch)
    with network_trainer(
        features.withColumn(HELD_OUT, is_holdout), LABEL, settings
    ) as trainer:
        save_checkpoint = partial(Progress.save, folder=checkpoint_folder)
        return trainer.fit(
            settings, start=checkpoint, after_epoch=save_checkpoint
        ).progress


def _features(trips: DataFrame, run_folder: Location) -> DataFrame:
    """Compute features, fitting the pipeline on the first attempt and reloading it afterwards."""
    pipeline_versions = VersionedFolder(run_folder / "preprocessing")
    if latest_version := pipeline_versions.latest():
        return load_pipeline(latest_version.folder).transform(trips)
    preprocessing, features = fit_transform(recipes.label_recipe(), trips)
    with pipeline_versions.publish() as folder:
        save_pipeline(preprocessing, folder)
        JobOutput(folder).quarantine(recipes.CLEANING_VALIDATION_RULE.rejected(trips))
    return features


def _publish_model(final_progress: Progress, run_folder: Location) -> None:
    model_versions = VersionedFolder(run_folder / "model")
    if model_versions.latest():
        return
    preprocessing = load_pipeline(
        VersionedFolder(run_folder / "preprocessing").latest().folder
    )
    network = networks.LABELS.network(len(recipes.LABEL_FEATURES))
    with model_versions.publish() as folder:
        save_pipeline(
            chain(preprocessing, NetworkModel(network, final_progress.state.weights)),
            folder,
        )
