"""Open tables and topics from location strings passed on the command line or by a scheduler."""

import os
from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from brewflow.sources.tables import CatalogTable, FolderTable, JdbcTable, Table
from brewflow.sources.topics import BrokerTopics, FolderTopics, Topics

# Maps JDBC options to environment variables, which keep credentials off the command line.
_CREDENTIAL_ENV_VARS = {
    "user": "BREWFLOW_JDBC_USER",
    "password": "BREWFLOW_JDBC_PASSWORD",
}


def open_table(spark: SparkSession, location: str) -> Table:
    """Open ``jdbc:URL#TABLE`` as a JDBC table, ``catalog:NAME`` as a catalog table, and anything else as a folder."""
    if location.startswith("jdbc:"):
        url, _, table_name = location.rpartition("#")
        if not url or not table_name:
            raise ValueError("Name a database table as jdbc:URL#TABLE")
        options = {
            option: os.environ[env_var]
            for option, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return JdbcTable(spark, url, table_name, options=options)
    if location.startswith("catalog:"):
        return CatalogTable(spark, location.removeprefix("catalog:"))
    return FolderTable(spark, location)


def open_topics(spark: SparkSession, location: str) -> Topics:
    """Open topics on a broker (``broker://HOST:PORT``) or in a folder. Append options as ``?NAME=VALUE&...``."""
    base_location, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    if base_location.startswith("broker://"):
        return BrokerTopics(spark, base_location.removeprefix("broker://"), options)
    return FolderTopics(spark, base_location, options)
