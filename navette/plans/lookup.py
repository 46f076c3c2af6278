"""Finding stored documents by the keys that the collections are laid out for.

A type or a sensor's id prunes folders, a document id skips row groups by their
smallest and largest value, and the other keys skip them by bloom filters.
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navette.sources.collections import BUCKET, LAYOUT, PAGE, TYPE_KEY, read_stored, sensor_bucket, type_key

# Collection -> {key: whether it is a number}
KEYS: dict[str, dict[str, bool]] = {
    "lignes": {"id_ligne": True, "nom_ligne": False, "type": False},
    "capteurs": {"id_capteur": True, "type_capteur": False, "arret.id_arret": True, "arret.id_ligne": True},
}
Request = tuple[str, str, str | None]


def as_id(text: str) -> int | None:
    """The whole number that ``text`` stands for, or None if there is none an id can hold."""
    try:
        number = Decimal(text)
        whole = int(number)
    except (InvalidOperation, OverflowError, ValueError):
        return None
    return whole if whole == number and -(2**63) <= whole < 2**63 else None


def lookup_documents(spark: SparkSession, collections_dir: str, requests: list[Request]) -> DataFrame:
    """(collection, champ, valeur, id_document) for every document whose key equals the value.

    Each request is (collection, key, value as text). Text compares exactly and
    ids as numbers; a null value matches nothing. Requests of one key share one scan.
    """
    wanted: dict[tuple[str, str], dict[str, int | str]] = {}
    for collection, key, value in requests:
        if key not in KEYS.get(collection, {}):
            raise ValueError(f"no lookup by {key!r} in collection {collection!r}")
        typed = as_id(value) if value is not None and KEYS[collection][key] else value
        if typed is not None:
            wanted.setdefault((collection, key), {})[value] = typed
    found = spark.createDataFrame([], "collection string, champ string, valeur string, id_document bigint")
    for (collection, key), values in wanted.items():
        type_col, id_col = LAYOUT[collection]
        stored = read_stored(spark, collections_dir, collection).where(F.col(PAGE).isNull())
        if key == type_col:
            stored = stored.where(F.col(TYPE_KEY).isin([type_key(F.lit(v)) for v in values]))
        if key == "id_capteur":
            stored = stored.where(F.col(BUCKET).isin([sensor_bucket(F.lit(v).cast("bigint")) for v in values.values()]))
        asked = F.array(*(F.struct(F.lit(text).alias("valeur"), F.lit(v).alias("cle")) for text, v in values.items()))
        hits = stored.where(F.col(key).isin(list(set(values.values())))).select(
            F.lit(collection).alias("collection"),
            F.lit(key).alias("champ"),
            F.explode(F.filter(asked, lambda r: r["cle"] == F.col(key))).alias("demande"),
            F.col(id_col).alias("id_document"),
        )
        found = found.unionByName(hits.select("collection", "champ", "demande.valeur", "id_document"))
    return found


def example_requests(spark: SparkSession, collections_dir: str) -> list[Request]:
    """One request for each key; the name asked for is that of line 1."""
    first = read_stored(spark, collections_dir, "lignes").where("id_ligne = 1").select("nom_ligne").first()
    values = {"type": "Bus", "type_capteur": "CO2", "nom_ligne": first["nom_ligne"] if first else None}
    return [(collection, key, values.get(key, "1")) for collection, keys in KEYS.items() for key in keys]
