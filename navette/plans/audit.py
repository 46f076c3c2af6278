"""Checking the keys of the source tables before a migration.

The migration leaves out rows with null keys and loses children of unknown
parents without a word. The audit counts both for every key column, and copies
each orphan row to a repair table, so that it can be mended at the source.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.schemas import SOURCE_TABLES
from navette.session import join_path
from navette.sources.tables import SourceTables

# Column that names, in a repair table, the reference that leads nowhere.
AT_FAULT = "colonne_en_faute"
LINKS_TABLE = "arret_quartier"

# Table -> {column that refers to another table: that table}
REFERENCES: dict[str, dict[str, str]] = {
    "arret": {"id_ligne": "ligne"},
    "arret_quartier": {"id_arret": "arret", "id_quartier": "quartier"},
    "vehicule": {"id_ligne": "ligne", "id_chauffeur": "chauffeur"},
    "horaire": {"id_arret": "arret", "id_vehicule": "vehicule"},
    "trafic": {"id_ligne": "ligne"},
    "incident": {"id_trafic": "trafic"},
    "capteur": {"id_arret": "arret"},
    "mesure": {"id_capteur": "capteur"},
}


def orphans(t: SourceTables, table: str, column: str) -> DataFrame:
    """Rows of ``table`` whose non-null ``column`` is no id of the table it refers to."""
    parent = t.get(REFERENCES[table][column])
    known = parent.select(F.col(parent.columns[0]).alias(column)).distinct()
    return t.get(table).where(F.col(column).isNotNull()).join(known, column, "left_anti")


def key_counts(t: SourceTables, table: str) -> DataFrame:
    """One row per key column of ``table`` with its rows, nulls and repeated own ids."""
    df = t.get(table)
    own = None if table == LINKS_TABLE else df.columns[0]
    columns = [*([own] if own else []), *REFERENCES.get(table, {})]
    totals = [F.count(F.lit(1)).alias("nb_lignes"), *(F.count(c).alias(f"n_{c}") for c in columns)]
    if own:
        totals.append(F.count_distinct(own).alias("distincts"))
    per_column = [
        F.struct(
            F.lit(table).alias("table_source"),
            F.lit(c).alias("colonne"),
            F.lit(REFERENCES.get(table, {}).get(c) if c != own else None).cast("string").alias("parent"),
            "nb_lignes",
            (F.col("nb_lignes") - F.col(f"n_{c}")).alias("nb_nuls"),
            (F.col(f"n_{c}") - F.col("distincts") if c == own else F.lit(None).cast("bigint")).alias("nb_repetes"),
        )
        for c in columns
    ]
    return df.agg(*totals).select(F.inline(F.array(*per_column)))


def audit_source_keys(t: SourceTables, repair_dir: str) -> DataFrame:
    """(table_source, colonne, parent, nb_lignes, nb_nuls, nb_orphelins, nb_repetes) per key column.

    Orphan rows are written to ``<repair_dir>/<table>``, once per reference at
    fault, which ``colonne_en_faute`` names. The source tables stay as they are.
    """
    spark = t.ligne.sparkSession

    def set_aside(table: str) -> DataFrame:
        found = None
        for column in REFERENCES[table]:
            rows = orphans(t, table, column).select(*t.get(table).columns, F.lit(column).alias(AT_FAULT))
            found = rows if found is None else found.unionByName(rows)
        path = join_path(repair_dir, table)
        found.write.parquet(path)
        return (
            spark.read.schema(found.schema).parquet(path)
            .groupBy(F.lit(table).alias("table_source"), F.col(AT_FAULT).alias("colonne"))
            .agg(F.count(F.lit(1)).alias("nb_orphelins"))
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        counted = list(pool.map(set_aside, REFERENCES))
    lost, keys = counted[0], key_counts(t, SOURCE_TABLES[0])
    for part in counted[1:]:
        lost = lost.unionByName(part)
    for table in SOURCE_TABLES[1:]:
        keys = keys.unionByName(key_counts(t, table))
    return keys.join(lost, ["table_source", "colonne"], "left").select(
        "table_source", "colonne", "parent", "nb_lignes", "nb_nuls",
        F.when(F.col("parent").isNotNull(), F.coalesce("nb_orphelins", F.lit(0))).alias("nb_orphelins"),
        "nb_repetes",
    )
