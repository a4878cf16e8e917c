"""Source columns of the three lead sheets and their mappings to the common lead schema."""

from dataclasses import dataclass

COMMON_COLUMNS = ("name", "email", "phone", "program", "area", "type", "copy")
DATE_COLUMNS = ("cancellation_date", "birth_date", "end_date", "data")


@dataclass(frozen=True)
class Sheet:
    """The schema of a lead sheet.

    `renamed` holds (common column, source column) pairs for names that differ. `infers_area` means
    the sheet has no area column, so the area is derived from the program.
    """

    name: str
    columns: tuple[str, ...]
    renamed: tuple[tuple[str, str], ...] = ()
    infers_area: bool = False

    def source_of(self, common_column: str) -> str | None:
        """Return the source column for `common_column`, or None if the sheet lacks it."""
        source_column = dict(self.renamed).get(common_column, common_column)
        return source_column if source_column in self.columns else None


LAPSED = Sheet(
    "base_inativa",
    (
        "client_id",
        "name",
        "cpf",
        "email",
        "phone_1",
        "phone_2",
        "product",
        "area",
        "type",
        "copy",
        "cancellation_date",
        "address",
        "city",
        "state",
        "kind",
    ),
    renamed=(("phone", "phone_1"), ("program", "product")),
)
ACTIVE = Sheet(
    "base_ATIVA",
    (
        "name",
        "cpf",
        "email",
        "phone",
        "phone_alt",
        "program",
        "area",
        "expertise",
        "copy",
        "address",
        "city",
        "birth_date",
        "payment_type",
        "invoice_type",
        "end_date",
    ),
)
CART = Sheet(
    "base_carrinho",
    ("requestid", "nome", "email", "celular", "programa", "produtos", "data", "copy"),
    renamed=(("name", "nome"), ("phone", "celular"), ("program", "programa")),
    infers_area=True,
)
ALL_SHEETS = (LAPSED, ACTIVE, CART)
SHEETS_BY_NAME = {sheet.name: sheet for sheet in ALL_SHEETS}
