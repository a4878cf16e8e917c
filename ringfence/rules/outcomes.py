"""Suppression and recontact rules based on call and chat outcomes.

Match terms use the exact spelling recorded by the dialer and the chat tool, including typos.
"""

from dataclasses import dataclass

from ringfence.functions.matching import Contains, Equals, Labels, Matcher

RECONTACT_ALLOWED = "retornar"


@dataclass(frozen=True)
class ScoreRule:
    """Suppress a phone whose last `depth` contacts include a refusal or `max_failures` failures."""

    failure: Matcher
    refusal: Matcher
    depth: int = 10
    max_failures: int = 7


@dataclass(frozen=True)
class RecontactRule:
    """Cooldown days per outcome, and the opt-out outcomes that block further contact."""

    wait_days: Labels
    opt_out: Matcher
    opt_out_status: str

    @property
    def status(self) -> Labels:
        return Labels(((self.opt_out, self.opt_out_status),), default=RECONTACT_ALLOWED)


CALL_SCORE = ScoreRule(
    failure=Contains("badnumber", "badline_qtd", "canceldial", "noanswer"),
    refusal=Contains(
        "acionar",
        "improdutivo caixa postal nao atende",
        "hsm",
        "desconhece",
        "improdutivo numero errado",
        "afinidade",
        "recusa",
    ),
)

CHAT_SCORE = ScoreRule(
    failure=Contains("automatica", "relacionado", "cae"),
    refusal=Contains("recusa", "acionar", "interesse", "errado"),
)

# Days to wait after a call, by disposition; the first match wins.
CALL_COOLDOWN_DAYS = (
    (Contains("agendado", "outra plataforma"), 0),
    (Contains("nao localizado", "bolsa gratuita"), 15),
    (
        Contains(
            "matricula",
            "financeiro",
            "outra formacao",
            "curso de interesse",
            "outra ies",
            "analise de disciplinas",
            "metodologia",
        ),
        30,
    ),
    (
        Contains(
            "ligacao falhando",
            "ligacao caiu",
            "sem audio",
            "nao informou",
            "nao atende",
            "apresentacao",
            "metodo pagamento",
            "intresse em evento",
        ),
        7,
    ),
    (Contains("inadimplente"), 60),
    (Contains("semestre", "nao quer ead", "sem tempo", "sem interesse"), 180),
)

# Days to wait after a chat, by tag. "sem tag" must precede "tag", which would otherwise shadow it.
CHAT_COOLDOWN_DAYS = (
    (Equals(""), 0),
    (Contains("sem tag"), 15),
    (
        Contains(
            "final de semana", "transferencia", "parou de interagir", "abandono", "tag"
        ),
        0,
    ),
    (Contains("automatica", "metodo de pagamento", "evento", "bolsa gratuita"), 15),
    (Contains("semestre", "sem interesse", "sem tempo", "analise de disciplinas"), 180),
    (
        Contains(
            "matricula", "aluno", "financeiro", "curso", "metodologia", "outra ies"
        ),
        30,
    ),
    (Contains("parou de responder", "negociacao"), 7),
)

CALL_RECONTACT_RULE = RecontactRule(
    wait_days=Labels(CALL_COOLDOWN_DAYS, default=0),
    opt_out=Contains(
        "badnumber",
        "fora do publico",
        "nao acionar",
        "desconhece",
        "numero errado",
        "sem afinidade",
        "sem interesse",
    ),
    opt_out_status="Não retornar",
)

CHAT_RECONTACT_RULE = RecontactRule(
    wait_days=Labels(CHAT_COOLDOWN_DAYS, default=10),
    opt_out=Contains(
        "numero errado", "nao acionar", "rel", "fora do publico", "engano"
    ),
    opt_out_status="Não_Retorno",
)

# The outcome that counts as a successful enrollment.
ENROLLED_OUTCOME = Contains("matricula")
