"""Storage locations for a deployment."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Locations:
    """Folder paths or URIs accessible to all executors. The folders need not exist beforehand."""

    landing: str
    processed: str
    archive: str
    markers: str
    table: str
    models: str
    quarantine: str
    journal: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Locations":
        """Default each location to a subfolder of `root`, unless overridden by keyword."""
        defaults = {
            field.name: f"{root.rstrip('/')}/{field.name}" for field in fields(cls)
        }
        return cls(**defaults | overrides)
