"""Rules that derive professional areas and list types from mailing names and program codes."""

from ringfence.functions.matching import Contains, Equals, Labels

OTHER_AREAS = "Outras Áreas"

# Area inferred from the mailing name.
MAILING_AREA = Labels(
    (
        (Contains("mental", "psicologia"), "Psicologia"),
        (Contains("multi"), "Multi"),
        (Contains("fisio"), "Fisioterapia"),
        (Contains("enf"), "Enfermagem"),
        (Contains("medic"), "Medicina"),
        (Contains("nutri"), "Nutrição"),
        (Contains("vet"), "Veterinária"),
        (Contains("ped"), "Pediatria"),
        (Contains("psiquia"), "Psiquiatria"),
    ),
    default=OTHER_AREAS,
)

# Manual and inbound campaigns have a fixed list type; others derive it from the mailing name.
CAMPAIGN_LIST_TYPE = Labels.exact({"1690": "Chamada_manual", "1553": "receptivoWay"})
MAILING_LIST_TYPE = Labels(
    (
        (Contains("legado"), "legado"),
        (Contains("evento"), "evento"),
        (Contains("cancel"), "cancelados"),
        (Contains("inativ"), "inativa"),
        (Contains("ativ"), "ativa"),
        (Contains("material"), "Material Rico"),
        (Contains("leads"), "Base Leads"),
        (Contains("carri"), "Carrinho"),
    )
)

# Area inferred from the program codes in a cart's accent-stripped text.
# PROPSICOMED must be matched first because it contains PROPSICO.
CART_AREA = Labels(
    (
        (Contains("PROPSICOMED"), "Psiquiatria"),
        (Contains("PRONEUROPSI", "PROAPSI", "PROCOGNITIVA", "PROPSICO"), "Psicologia"),
        (Contains("PROPSIQ"), "Psiquiatria"),
        (
            Contains("PROEMPED", "PRONEUROPED", "PROPED", "PRORN", "PROTIPED"),
            "Pediatria",
        ),
        (Contains("PROENF/APS", "PROENF/SMN", "PROENF/TI", "PROENF-URG"), "Enfermagem"),
        (
            Contains(
                "PROFISIO/TRAUMA",
                "PROFISIO/TO+",
                "PROFISIO/TIA",
                "PROFISIO/PED",
                "PROFISIO/NEURO",
                "PROFISIO/ESP",
                "PROFISIO/CARDIO",
            ),
            "Fisioterapia",
        ),
        (Contains("PROPALIATIVO"), "Multi"),
        (Contains("PRONUTRI"), "Nutrição"),
        (Contains("PROMEVET"), "Veterinária"),
        (
            Contains(
                "PROACI",
                "PROAGO",
                "PROAMI",
                "PROANESTESIA",
                "PROATO",
                "PROCARDIOL",
                "PROCLIM",
                "PROENDOCRINO",
                "PROENDOGASTRO",
                "PROGER",
                "PROMEDE",
                "PROMEF",
                "PRONEURO",
                "PRO-ORL",
                "PRORAD",
                "PROTERAPEUTICA",
                "PROURGEM",
            ),
            "Medicina",
        ),
    ),
    default="Não identificado",
)

_MEDICINE_CODES = Equals("PROURGEM", "PROENDÓCRINO", "PRO-UROLOGIA", "PROTERAPÊUTICA")

# Fallback area on order lines for products missing from the catalogue.
UNLISTED_LINE_AREA = Labels(
    (
        (_MEDICINE_CODES, "Medicina"),
        (Equals("PROMEVET"), "Veterinária"),
        (Equals("PROENF-URG"), "Enfermagem"),
        (Equals("PROFISIO/NEURO", "PROFISIO/TRAUMA"), "Fisioterapia"),
    )
)

# The sales report renames one catalogue area and maps more of the unlisted products to an area.
LISTED_REPORT_AREA = Labels(((Contains("mental"), "Psicologia"),), keep_others=True)
UNLISTED_REPORT_AREA = Labels(
    (
        (_MEDICINE_CODES, "Medicina"),
        (Equals("PROEMED", "PRORN", "PRONEUROPED"), "Pediatria"),
        (Equals("PROPSIQ", "PROPSICOMED"), "Psiquiatria"),
        (Equals("PROMEVET"), "Veterinária"),
        (Equals("PRONUTRI"), "Nutrição"),
        (Contains("PROENF"), "Enfermagem"),
        (Contains("PROFISIO"), "Fisioterapia"),
        (Equals("PRONEUROPSI", "PROPSICO", "PROCOGNITIVA"), "Psicologia"),
    ),
    default=OTHER_AREAS,
)
