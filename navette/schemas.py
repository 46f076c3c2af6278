"""Declared schemas of the source tables and of the three document collections.

Column names keep the source database's French names because they are the
data contract shared with existing reports: ligne = line, arret = stop,
quartier = district, horaire = scheduled call, trafic = trip record,
capteur = sensor, mesure = reading, chauffeur = driver.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

# Source tables, in the order the migration reads them.
SOURCE_DDL: dict[str, str] = {
    "ligne": "id_ligne bigint, nom_ligne string, type string, frequentation_moyenne double",
    "quartier": "id_quartier bigint, nom string, geojson string",
    "arret": "id_arret bigint, nom string, id_ligne bigint, latitude double, longitude double",
    "arret_quartier": "id_arret bigint, id_quartier bigint",
    "chauffeur": "id_chauffeur bigint, nom string",
    "vehicule": (
        "id_vehicule bigint, id_ligne bigint, id_chauffeur bigint, "
        "type_vehicule string, immatriculation string"
    ),
    "horaire": (
        "id_horaire bigint, id_arret bigint, id_vehicule bigint, "
        "heure_prevue string, passagers_estimes bigint"
    ),
    "trafic": "id_trafic bigint, id_ligne bigint, retard_minutes bigint",
    "incident": "id_incident bigint, id_trafic bigint, description string, gravite string",
    "capteur": (
        "id_capteur bigint, id_arret bigint, type_capteur string, "
        "latitude double, longitude double"
    ),
    "mesure": (
        "id_mesure bigint, id_capteur bigint, horodatage string, valeur double, unite string"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# Element types shared by several collections.
INCIDENT_ELEMENT = "struct<id_incident:bigint,description:string,gravite:string>"
TRIP_ELEMENT = (
    f"struct<id_trafic:bigint,retard_minutes:bigint,incidents:array<{INCIDENT_ELEMENT}>>"
)
CALL_VEHICLE = (
    "struct<id_vehicule:bigint,type_vehicule:string,immatriculation:string,"
    "id_ligne_officielle:bigint>"
)
CALL_ELEMENT = (
    f"struct<heure_prevue:timestamp_ntz,passagers_estimes:bigint,vehicule:{CALL_VEHICLE}>"
)
STOP_DISTRICT = "struct<id_quartier:bigint,nom:string>"
LINE_STOP_ELEMENT = (
    "struct<id_arret:bigint,nom:string,latitude:double,longitude:double,"
    f"quartiers:array<{STOP_DISTRICT}>,horaires:array<{CALL_ELEMENT}>,"
    "capteurs_ids:array<bigint>>"
)
DRIVER_ELEMENT = "struct<id_chauffeur:bigint,nom_chauffeur:string>"
VEHICLE_ELEMENT = "struct<id_vehicule:bigint,immatriculation:string,type_vehicule:string>"
TRIP_STATS = "struct<total_retard:double,nb_trajets:bigint,moyenne_precalc:double>"
GEOMETRY = "struct<type:string,coordinates:string>"
DISTRICT_STOP = "struct<id_arret:bigint,nom:string,id_ligne:bigint,nom_ligne:string>"
POINT = "struct<type:string,coordinates:array<double>>"
READING_ELEMENT = (
    "struct<id_mesure:bigint,horodatage:timestamp_ntz,valeur:double,unite:string>"
)

# The three collections.
COLLECTION_DDL: dict[str, str] = {
    "lignes": (
        "id_ligne bigint, nom_ligne string, type string, co2_moyen_ligne double, "
        f"chauffeurs_cache array<{DRIVER_ELEMENT}>, "
        f"vehicules_cache array<{VEHICLE_ELEMENT}>, "
        f"stats_trafic {TRIP_STATS}, "
        f"arrets array<{LINE_STOP_ELEMENT}>, "
        f"trafic array<{TRIP_ELEMENT}>, "
        "frequentation_moyenne double"
    ),
    "quartiers": (
        f"id_quartier bigint, nom string, geom {GEOMETRY}, arrets array<{DISTRICT_STOP}>"
    ),
    "capteurs": (
        f"id_capteur bigint, type_capteur string, position {POINT}, "
        f"arret {DISTRICT_STOP}, mesures array<{READING_ELEMENT}>"
    ),
}

COLLECTIONS: tuple[str, ...] = tuple(COLLECTION_DDL)


def struct_type(ddl: str) -> StructType:
    """Parse a ``name type, ...`` DDL string into a StructType."""
    parsed = _parse_datatype_string(ddl)
    assert isinstance(parsed, StructType)
    return parsed


def source_schema(table: str) -> StructType:
    return struct_type(SOURCE_DDL[table])


def collection_schema(name: str) -> StructType:
    return struct_type(COLLECTION_DDL[name])
