"""Read run configurations from INI files."""

import configparser
from dataclasses import dataclass
from pathlib import Path, PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each configuration table column to its INI section and key.
SETTING_KEYS = {
    "replay_database": ("Replay_DB", "ReplayDatabase"),
    "log_file_name": ("Log_Source", "logFileName"),
    "statement_timeout": ("Run_Settings", "StatementTimeout"),
    "optimizer": ("Run_Settings", "Optimizer"),
    "standard_conforming_strings": ("Run_Settings", "Standard_Conforming_Strings"),
    "replay_type_execution": ("Run_Settings", "ReplayTypeExecution"),
    "replay_run_explain": ("Run_Settings", "ReplayRunExplain"),
    "replay_num_threads": ("Run_Settings", "ReplayNumThreads"),
}
# Maps each connection parameter of the target server to its INI section and key.
SERVER_KEYS = {
    "host": ("Replay_DB", "ReplayDatabaseIPAddress"),
    "port": ("Replay_DB", "ReplayDatabasePort"),
    "user": ("Replay_DB", "ReplayDatabaseUsername"),
}
PATTERN_FILE_KEY = ("Excluded_Queries", "excludedQueryFile")
RESULT_TABLE_KEY = ("Result_DB", "ResultTableName")


@dataclass(frozen=True)
class ConfigFile:
    """A raw run configuration. Its settings are validated later, as a DataFrame row."""

    name: str
    settings: dict[str, str | None]
    server: dict[str, str]
    pattern_file: str | None
    result_table: str

    @classmethod
    def read(cls, path: str) -> "ConfigFile":
        """Parse an INI file, using None for missing settings.

        A relative pattern file path is resolved against the INI file's directory.
        """
        config_path = Path(path).resolve()
        parser = configparser.ConfigParser(allow_no_value=True, interpolation=None)
        parser.read_string(config_path.read_text(encoding="utf-8"))

        def get_value(key: tuple[str, str]) -> str | None:
            return parser.get(*key, fallback=None)

        pattern_file = get_value(PATTERN_FILE_KEY)
        if pattern_file and ":" not in pattern_file:
            pattern_file = str(config_path.parent / pattern_file)
        return cls(
            name=config_path.name,
            settings={column: get_value(key) for column, key in SETTING_KEYS.items()},
            server={
                name: get_value(key)
                for name, key in SERVER_KEYS.items()
                if get_value(key)
            },
            pattern_file=pattern_file,
            result_table=get_value(RESULT_TABLE_KEY) or "results",
        )

    @property
    def log_path(self) -> str | None:
        """The configured log file path."""
        return self.settings["log_file_name"]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row configuration table, with the log path reduced to its base name."""
        log_name = self.log_path and PurePosixPath(self.log_path).name
        row = {"config_name": self.name, **self.settings, "log_file_name": log_name}
        columns = {name: pa.array([value], pa.string()) for name, value in row.items()}
        return spark.createDataFrame(pa.table(columns))
