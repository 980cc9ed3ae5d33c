"""Save and load fitted models, which are published like tables. A saved model includes its input names and order."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer

from shelfcast.sources.published import Publication, Snapshot


def get_model_key(name: str) -> str:
    return f"models/{name}"


def save_model(publication: Publication, name: str, model: Transformer) -> None:
    PipelineModel([model]).save(publication.replace_files(get_model_key(name)))


def unpublish_model(publication: Publication, name: str) -> None:
    publication.folders.pop(get_model_key(name), None)


def has_model(snapshot: Snapshot, name: str) -> bool:
    return bool(snapshot.paths(get_model_key(name)))


def load_model(snapshot: Snapshot, name: str) -> Transformer:
    if not has_model(snapshot, name):
        raise FileNotFoundError(f"no model {name} is published in {snapshot.root}")
    return PipelineModel.load(snapshot.paths(get_model_key(name))[0]).stages[0]
