"""Schema definitions for the two raw feeds and the five star schema tables.

Readers, quality checks, the constrained load and the database DDL all derive from this module.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Star schema DataFrames, keyed by table name.
Star = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Feed:
    """A JSON-lines feed: its declared top-level fields and their Spark types."""

    name: str
    fields: Mapping[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from each JSON field to its snake_case column name."""
        return {
            field: re.sub("([A-Z])", r"_\1", field).lower() for field in self.fields
        }

    @property
    def schema(self) -> str:
        """The DDL schema of the feed's typed records."""
        return ", ".join(
            f"{name} {self.fields[field]}" for field, name in self.columns.items()
        )

    def of_type(self, data_type: str) -> list[str]:
        """Return the JSON fields declared with the given type."""
        return [
            field
            for field, field_type in self.fields.items()
            if field_type == data_type
        ]


LOG_FEED = Feed(
    "log",
    {
        "artist": "string",
        "auth": "string",
        "firstName": "string",
        "gender": "string",
        "itemInSession": "bigint",
        "lastName": "string",
        "length": "string",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "bigint",
        "sessionId": "bigint",
        "song": "string",
        "status": "bigint",
        "ts": "bigint",
        "userAgent": "string",
        "userId": "string",
    },
)

SONG_FEED = Feed(
    "song",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "artist_name": "string",
        "artist_location": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "duration": "double",
        "year": "bigint",
        "num_songs": "bigint",
    },
)


@dataclass(frozen=True)
class Field:
    """A star schema column and its constraints.

    ``parent`` names the table that a foreign key references. ``stored_as`` is a wider storage type
    that loads use when source values may not fit the declared ``type``.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: str | None = None
    stored_as: str | None = None


@dataclass(frozen=True)
class Table:
    """A star schema table. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """The name of the primary key."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All column names except the primary key."""
        return self.columns[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[str]:
        """The names of the tables referenced by this table's foreign keys."""
        return [field.parent for field in self.foreign_keys]

    @property
    def stored_schema(self) -> str:
        """The DDL schema that loads use to write the table."""
        return ", ".join(
            f"{field.name} {field.stored_as or field.type}" for field in self.fields
        )


ARTISTS = Table(
    "artists",
    (
        Field("artist_id", "string", required=True, max_length=64),
        Field("name", "string", required=True, max_length=255),
        Field("location", "string", max_length=255),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
)

SONGS = Table(
    "songs",
    (
        Field("song_id", "string", required=True, max_length=64),
        Field("title", "string", required=True, max_length=255),
        Field("artist_id", "string", required=True, max_length=64, parent="artists"),
        Field("year", "int", stored_as="bigint"),
        Field("duration", "double"),
    ),
)

USERS = Table(
    "users",
    (
        Field("user_id", "string", required=True, max_length=64),
        Field("first_name", "string", max_length=100),
        Field("last_name", "string", max_length=100),
        Field("gender", "string", max_length=1),
        Field("level", "string", max_length=20),
    ),
)

TIME_TABLE = Table(
    "time_table",
    (
        Field("start_time", "timestamp", required=True),
        Field("hour", "int", required=True),
        Field("day", "int", required=True),
        Field("week", "int", required=True),
        Field("month", "int", required=True),
        Field("year", "int", required=True),
        Field("weekday", "int", required=True),
    ),
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", "timestamp", required=True, parent="time_table"),
        Field("user_id", "string", required=True, max_length=64, parent="users"),
        Field("level", "string", max_length=20),
        Field("session_id", "int", required=True, stored_as="bigint"),
        Field("location", "string", max_length=255),
        Field("user_agent", "string"),
        Field("song_id", "string", required=True, max_length=64, parent="songs"),
        Field("artist_id", "string", required=True, max_length=64, parent="artists"),
    ),
)

# Events have no ID, so these columns form the natural key of a play.
PLAY_IDENTITY = ["start_time", "user_id", "session_id", "song_id"]

# In dependency order: parent tables come before the tables that reference them.
STAR = {table.name: table for table in (ARTISTS, SONGS, USERS, TIME_TABLE, SONGPLAYS)}
