"""Storage locations for a deployment's files and tables."""

from dataclasses import dataclass, fields

from policyloom.sources.catalog import TableName


@dataclass(frozen=True)
class Locations:
    """Paths on storage accessible to every executor. Tables can also be specified by catalog name."""

    landing: str
    progress: str
    locks: str
    quarantine: str | TableName
    bronze: str | TableName
    silver: str | TableName
    gold: str | TableName
    index: str
    answers: str | TableName

    @classmethod
    def under(cls, root: str, **overrides: str | TableName) -> "Locations":
        """Set each location to `<root>/<field name>`, unless it is given in `overrides`."""
        return cls(
            **{field.name: f"{root.rstrip('/')}/{field.name}" for field in fields(cls)}
            | overrides
        )
