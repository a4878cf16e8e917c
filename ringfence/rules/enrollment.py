"""Institutions, admission modes and limits for the enrollment campaigns."""

from datetime import date

from ringfence.functions.matching import Contains, Equals, Labels

INTAKE_START = date(2026, 1, 1)
ENROLLED_STAGE = "enrolled"

# Maps each institution's product code to the dialer campaign that calls its applicants.
CAMPAIGN_BY_INSTITUTION_CODE = {
    "11": 1681,
    "14": 1679,
    "19": 1681,
    "22": 1681,
    "34": 1681,
    "43": 1680,
}
INSTITUTION = Labels.exact(
    {code: f"IES{code}" for code in CAMPAIGN_BY_INSTITUTION_CODE}
)
ROUTING = Labels.exact(
    {f"IES{code}": campaign for code, campaign in CAMPAIGN_BY_INSTITUTION_CODE.items()}
)

# Funnel statuses eligible for contact. A disqualified applicant is treated as newly registered.
FUNNEL_STATUSES = ("Inscrito", "Avaliado", "Pré-Matriculado")
STATUS = Labels.exact({"Desclassificado": "Inscrito"}, keep_others=True)

# Admission modes, which the institutions send as codes or as text.
ADMISSION_MODE = Labels(
    (
        (Equals("75"), "PROUNI"),
        (Equals("100"), "ENEM"),
        (Equals("9"), "Transferencia"),
        (Equals("8"), "Transferencia Interna"),
        (Equals("74"), "Vestibular online"),
        (Equals("Posgraduacao"), "PosGraduação"),
        (Equals("001"), "Teste Forma Ingresso"),
        (Equals("11"), "2º Graduação(Ex Aluno)"),
        (Equals("11-1"), "2º Graduação"),
        (
            Contains("transferenciainterna", "transferênciainterna"),
            "Transferencia Interna",
        ),
        (Contains("vestibular"), "Vestibular online"),
    ),
    keep_others=True,
)

# Outcomes that mark an applicant as do-not-contact, and the label that replaces them.
DO_NOT_CONTACT = "Não_acionar"
DO_NOT_CONTACT_OUTCOME = Contains(
    "matricula",
    "recusa",
    "nao acionar",
    "sem interesse",
    "inadimplente",
    "ja e aluno",
    "telefone incorreto",
    "sem afinidade",
)
MARK_DO_NOT_CONTACT = Labels(
    ((DO_NOT_CONTACT_OUTCOME, DO_NOT_CONTACT),), keep_others=True
)

# Maximum prior messages per applicant, and the minimum row counts for exporting a file.
CONTACT_CAP = 10
MIN_DIALER_ROWS = 11
MIN_MESSAGE_ROWS = 10
MESSAGE_PARTS = 4
