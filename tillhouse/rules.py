"""Business rules that are configurable per shop."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Invalid order statuses and defaults for missing values."""

    # Statuses that invalidate a sale, in English and Spanish. Any other, even "refunded", is valid.
    invalid_statuses: tuple[str, ...] = (
        "cancelled",
        "returned",
        "cancelado",
        "devuelto",
    )

    # Default labels for blank values.
    default_segment: str = "sin segmento"
    default_status: str = "desconocido"
    default_category: str = "sin categoría"

    # A blank email is imputed as prefix + customer id + suffix.
    imputed_email_prefix: str = "cliente_"
    imputed_email_suffix: str = "@sindatos.com"

    @classmethod
    def from_dict(cls, settings: dict) -> "Rules":
        """Build rules from parsed JSON, using defaults for missing settings."""
        statuses = tuple(settings.get("invalid_statuses", cls.invalid_statuses))
        return cls(**{**settings, "invalid_statuses": statuses})


DEFAULT_RULES = Rules()
