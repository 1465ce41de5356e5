"""Vocabularies of the clinical rules: lists of French terms, turned into patterns.

The terms are the registry's, so that results stay comparable.  They are written as text:
a blank stands for any white space, a hyphen for a hyphen, a blank or nothing, letters in
brackets may be missing, and a letter with an accent also matches without it.  ``whole``
wants word boundaries at both ends, so a stem such as "chimiotherap" leaves out longer
words on purpose; ``stems`` wants one at the start only.
"""

from __future__ import annotations

import re

_ACCENTS = {"é": "[eéè]", "è": "[eéè]", "à": "[àa]", "ô": "[oô]", "ï": "[iï]", "œ": "[œo]", "'": "['’]"}


def term(text: str) -> str:
    """Pattern of one term in the notation above."""
    out = []
    for part in re.findall(r"\([a-zé]+\)|.", text):
        if len(part) > 1:
            out.append(f"(?:{term(part[1:-1])})?")
        elif part == " ":
            out.append(r"\s+")
        elif part == "-":
            out.append(r"[\s-]?")
        else:
            out.append(_ACCENTS.get(part) or re.escape(part))
    return "".join(out)


def any_of(*terms: str) -> str:
    """One of the terms; of several that fit, the longest."""
    return "(?:" + "|".join(map(term, sorted(terms, key=len, reverse=True))) + ")"


def whole(*terms: str) -> str:
    return rf"\b{any_of(*terms)}\b"


def stems(*terms: str) -> str:
    return rf"\b{any_of(*terms)}"


def near(first: str, gap: int, second: str, shortest: bool = False) -> str:
    """``first``, then ``second`` after at most ``gap`` characters."""
    return first + rf"[\s\S]{{0,{gap}}}" + ("?" if shortest else "") + second


# TNM tokens --------------------------------------------------------------------------

T_VALUES = ["is", "x", "0", "1mi", "1a", "1b", "1c", "1", "2a", "2b", "2c", "2", "3a", "3b", "3c", "3", "4a", "4b", "4c", "4d", "4"]
N_VALUES = ["x", "0", "1mi", "1sn", "1a", "1b", "1c", "1", "2a", "2b", "2", "3a", "3b", "3c", "3"]
M_VALUES = ["x", "0", "1a", "1b", "1c", "1d", "1"]


def _axis(letter: str, values: list[str], gap: str = "") -> str:
    return letter + gap + "(?:" + "|".join(values) + ")"


# Prefix letters before an axis (c clinical, p pathological, y/r after treatment, a, i).
_PREFIX = "[cpyrai]{0,4}"
_T, _N, _M = (f"({_PREFIX}{_axis(a, v)})" for a, v in (("t", T_VALUES), ("n", N_VALUES), ("m", M_VALUES)))
_START, _END = "(?<![A-Za-z0-9])", "(?![A-Za-z0-9])"
_BETWEEN = r"\s*[/,;:=-]?\s*"

# Adjacent T N [M]; the M group accepts a bare "m" and has no end boundary.
TNM_STRICT = f"{_START}{_T}{_BETWEEN}{_N}{_BETWEEN}({_PREFIX}{_axis('m', [*M_VALUES, ''])})?"
# Loose T .. N .. M with gaps of at most 120 and 80 characters.
TNM_LOOSE = near(near(_START + _T, 120, _N, shortest=True), 80, _M, shortest=True)
T_TOKEN, N_TOKEN, M_TOKEN = (_START + axis + _END for axis in (_T, _N, _M))
# A T token qualified by MRI ("T2 IRM", "T3 (IRM)").
T_MRI = _START + _T + r"[\s,;:()\\/-]{0,12}irm\b"
# A raw TNM text with a post-treatment prefix, once separators are removed.
_AFTER_TREATMENT = "y[pc]?i?"
POST_TREATMENT_RAW = "|".join(
    _AFTER_TREATMENT + _axis(letter, values)
    for letter, values in (("t", T_VALUES), ("n", [v for v in N_VALUES if v != "1sn"]), ("m", [v for v in M_VALUES if v != "1d"]))
)
RAW_SEPARATORS = r"[\s.\-_/,:;()]+"

# Breast pathological pTNM (spaces allowed inside tokens) and the lone pT.
_PT = "(" + r"p\s*" + _axis("t", T_VALUES, r"\s*") + ")"
BREAST_PTNM = (
    _START + _PT + _BETWEEN + r"(p?\s*" + _axis("n", N_VALUES, r"\s*") + ")" + _BETWEEN
    + r"(p?\s*" + _axis("m", [v for v in M_VALUES if v != "1d"], r"\s*") + ")?"
)
BREAST_PT_ONLY = _START + _PT + _END

# Treatment ----------------------------------------------------------------------------

_SURGERY_WORDS = [
    "chirurgie", "chirurgical", "chirurgien", "chirurge", "chirurgee", "chirurgees",
    "mastectom", "tumorectom", "lumpectom", "curage",
]
TREATMENT = whole(
    *_SURGERY_WORDS, "chimiotherap", "radiochimiotherap", "radiotherap", "curieth", "curietherap", "hormonotherap",
    "immunotherap", "traitement", "post-operatoire", "post-op", "apres chirurg", "a recu", "a beneficie",
    "en cours de traitement", "sous chimiotherap", "sous radiotherap",
)
SURGERY = whole(*_SURGERY_WORDS, "oper", "operation", "opere", "operee", "operees", "intervention", "exerese")
CHEMO = whole("chimiotherap", "neoadjuv", "adjuv")
RADIOTHERAPY = whole("radiotherap", "radiochimiotherap", "irradiat", "curieth", "curietherap")
MAX_TREATMENT_KEYWORDS = 20

# Metastasis mentions and their vetoes ------------------------------------------------

_SECONDARY_SITES = [f"secondaire(s) {site}" for site in ("hepatiq", "osseu", "pulmon", "cerebr")]
_NONE = ["pas de", "sans", "absence de", "aucun", "aucune"]
_NONE_ELIDED = [*_NONE, "pas d'"]

METASTASIS = stems(
    "métast", "oligométast", *_SECONDARY_SITES, "atteinte métastatique", "maladie métastatique",
    "lésion(s) osseuse(s) multifocale(s)", "atteinte osseuse",
)
METASTASIS_NEGATION = whole(*_NONE_ELIDED)
METASTASIS_FIELD_NEGATION = whole("métasta(s)", "métasta(s)e(s)", "métasta(s)ique(s)") + r"\s*[:=-]\s*non\b"
METASTASIS_FORM_LABEL = (
    stems("type histologique") + r"\s*\(\s*primitif\s*,\s*" + any_of("métastase et origine") + r"\s*\)\s*:\s*primitif\b"
)
METASTASIS_LOCAL_NEGATION = whole("non", *_NONE)
RCP_FORM_BANNER = near(
    near(whole("rcp sein diagnostique"), 160, whole("rcp sein post chirurgical")), 160, whole("rcp sein métastatique")
)
DEPARTMENT_MENU = whole("pathologie thyroïdienne", "tumeur(s) neuro-endocrine(s)", "hémopathies", "métastase(s) osseuses")
METASTASIS_NEGATIVE_CONTEXT = near(whole(*_NONE), 60, stems("metast"))
REGIONAL_NODAL_CONTEXT = whole("ganglion(naire)", "adénomégalie", "adenopathie", "inguinal", "axillaire", "iliaque")
DISTANT_SECONDARY_SITE = whole(*_SECONDARY_SITES, "a distance", "visceral", "viscerale", "viscerales")
NO_OTHER_SECONDARY_LOCATION = whole(
    "pas d'autre localisation secondaire", "pas autre localisation secondaire", "aucun(e) autre localisation secondaire",
    "dedouan(e) toute localisation secondaire", "dédouanant toute localisation secondaire",
    "pas d'autre localisation a distance",
)
_LOCATION = whole("localisation secondaire(s)")
SECONDARY_LOCATION_NEGATED = near(whole(*_NONE_ELIDED), 40, _LOCATION) + "|" + near(_LOCATION, 40, whole(*_NONE_ELIDED))
_NODE_METASTASIS = whole("métastase(s) ganglionnaire(s)")
_BREAST_NODES = whole("axillaire(s)", "sus-claviculaire(s)", "sous-claviculaire(s)", "mammaire(s) interne(s)", "sentinelle(s)")
BREAST_REGIONAL_NODAL_METASTASIS = near(_NODE_METASTASIS, 80, _BREAST_NODES) + "|" + near(_BREAST_NODES, 80, _NODE_METASTASIS)
BREAST_DISTANT_METASTASIS = whole(
    "m1", "m1a", "m1b", "m1c",
    *(f"métastase(s) {site}(s)" for site in ("hépatique", "pulmonaire", "osseuse", "cérébrale", "viscérale", "péritonéale", "pleurale")),
    "localisation à distance", "adénopathie(s) à distance", "ganglion non régional",
)

# Lymph nodes ----------------------------------------------------------------------------

NODAL_POSITIVE = whole(
    "metastase ganglionnaire", "metastases ganglionnaires", "adenopathie(s) secondaire(s)",
    "envahissement ganglionnaire", "atteinte ganglionnaire",
)
NODAL_SUSPICIOUS = whole(
    "suspicion ganglionnaire", "suspicion atteinte ganglionnaire", "suspicion d'ganglionnaire", "suspicion d'atteinte ganglionnaire",
    "suspicion d' ganglionnaire", "suspicion d' atteinte ganglionnaire",
    "atteinte ganglionnaire suspect(e)", "adénopathie(s) suspect(e)(s)", "ganglion(naire)(s) suspect(e)(s)",
)
NODAL_NEGATION = whole(*_NONE_ELIDED, "pas d", "absence d", "absence d'")
NODAL_WINDOW_BEFORE = 120
NODAL_WINDOW_AFTER = 80

# Disease context ------------------------------------------------------------------------

PROSTATE_CONTEXT = whole(
    "prostate", "prostatique", "prostatectomie", "biopsie(s) prostatique(s)", "adénocarcinome prostatique",
    "loge prostatique", "pi-rads", "gleason", "isup", "psa",
)
BREAST_CONTEXT = whole(
    "sein", "mammaire", "sénologie", "mastectomie", "tumorectomie", "quadrantectomie", "carcinome canalaire",
    "carcinome lobulaire", "her2", "recepteur estrog", "recepteur progest", "grade sbr", "grade eln",
    "ganglion sentinelle axillaire",
)
MELANOMA_CONTEXT = whole("mélanome", "breslow", "clark", "ssm")
IMAGING_EVIDENCE = whole("scanner", "irm", "pet-scan", "pet-scanner", "tep", "imagerie", "bilan d'extension", "echo(graphie)")

# Melanoma -------------------------------------------------------------------------------

MELANOMA_WEAK_CERTAINTY = whole(
    "suspicion", "suspect", "suspecte", "possible", "probable", "douteux", "douteuse", "compatible avec", "à contrôler"
)
MELANOMA_EXCLUSION = whole(
    "réactionnel", "inflammatoire", "stable non suspect", "non suspect", "bénin", "cicatriciel", "post-opératoire", "post-thérapeutique"
)
_DEEP_NODES = ["médiastin", "hilaire", "rétro-périton", "lombo-aort", "para-aort"]
MELANOMA_NON_REGIONAL_NODE = whole(*_DEEP_NODES, "ganglion non régional", "adénopathie à distance")
MELANOMA_TRANSIT_SATELLITE = whole(
    "microsatellite", "microsatellites", "métastase(s) satellite(s)", "nodule(s) satellite(s)",
    "métastase(s) en transit", "lésion(s) en transit", "in-transit",
)
MELANOMA_SENTINEL_MAPPING = whole(
    "ganglion(s) fixant(s)", "ganglion(s) intensément fixant(s)", "radiotraceur", "gamma caméra", "sonde de détection",
    "migration cervicale", "lymphoscintigraphie", "ganglion(s) sentinelle(s)",
)
MELANOMA_METASTASIS_CONFIRMED = whole(
    "hyperfixation", "pet-scanner", "pet-scan", "évolutivité pulmonaire", "métastase(s) pulmonaire(s)",
    *(f"nodule(s) pulmonaire(s) {finding}" for finding in ("se major", "confirm", "métastat", "malin", "maligne", "suspect")),
    *(f"atteinte métastatique {site}" for site in ("pulmonaire", "hépatique", "osseuse", "cérébrale", "viscérale")),
    "bilan d'extension positif", "progression métastatique",
)
MELANOMA_PAST_HISTORY = whole("traité par", "a été", "ancienne", "antérieur", "antérieure", "anciennement") + r"|\ben\s+2\d{3}\b"
MELANOMA_SURVEILLANCE = whole(
    "surveillance", "rémission complète", "contrôle", "suivi", "pas de signe de récidive", "absence de récidive",
    "en rémission", "rémission maintenue",
)
# Metastatic sites in subtype order: brain, lung, other viscera, skin or distant node.
MELANOMA_M1D = whole("cérébral", "cérébrale", "cérébrales", "cerveau", "encéphal", "méning", "méningé")
MELANOMA_M1B = whole("pulmonaire", "pulmonaires", "poumon")
MELANOMA_M1C = whole(
    "viscéral", "viscérale", "viscérales", "foie", "hépatique", "hépatiques", "osseuse", "osseuses", "os", "surrénale",
    "péritonéale", "pleurale",
)
MELANOMA_M1A = whole(
    "ganglion non régional", "ganglionnaire à distance", "adénopathie à distance", "cutanée à distance",
    "sous-cutanée à distance", "musculaire à distance", *_DEEP_NODES,
)
LDH_HIGH = r"\bldh\b.{0,40}" + whole("élevé(e)(s)", "augmenté(e)(s)", "supérieur(e)(s) à", "haut(e)(s)")
LDH_NORMAL = r"\bldh\b.{0,40}" + whole("normal(e)(s)", "non élevé(e)(s)", "dans les normes")
ULCERATION = whole("ulcéré", "largement ulcéré", "ulcération")
ULCERATION_ABSENT = whole(
    "absence d'ulcération", "absence d' ulcération", "absence d ulcération", "sans ulcération", "non ulcéré", "ulcération absente",
    "pas d'ulcération", "pas d' ulcération", "pas d ulcération",
)
_MILLIMETRES = r"([0-9]+(?:[.,][0-9]+)?)\s*mm"
BRESLOW = rf"\bbreslow(?:\s*(?:de|:|=))?\s*{_MILLIMETRES}\b|\b{_MILLIMETRES}\s+{any_of("d'épaisseur selon breslow")}\b"

# Explicit stage and in situ -------------------------------------------------------------

EXPLICIT_STAGE = r"\b" + any_of("stade", "stage") + r"\s*(?:ajcc\s*)?(0|iv|iii[abc]?|ii[abc]?|i[abc]?|[1-4])\b"
EXPLICIT_STAGE_FALSE_POSITIVE = whole("ptose", "ptose mammaire", "oms")
EXPLICIT_STAGE_ONCOLOGY = whole(
    "cancer", "carcinom", "tumeur", "oncolog", "tnm", "ajcc", "métast", "invasi", "adénocarcinom"
)
EXPLICIT_STAGE_WINDOW = 80

DCIS = whole("ccis", "dcis", "carcinome canalaire in situ", "carcinome intracanalaire")
IN_SITU = whole("in situ")
NO_INVASION = whole(
    "absence de contingent infiltrant", "sans contingent infiltrant", "pas de contingent infiltrant",
    "absence d' invasion", "absence de invasion", "absence d' infiltration", "absence de infiltration", "non infiltrant", "non invasif", "pas de composante invasive", "absence de composante invasive",
    "absence de foyer infiltrant", "absence de carcinome invasif", "absence de carcinome infiltrant",
    "pas d' argument pour une infiltration", "pas de argument pour une infiltration",
    "pas d' argument pour une invasion", "pas de argument pour une invasion",
)
INVASION_EXCLUSION = whole(
    "micro-invasion", "micro-invasif", "carcinome infiltrant", "carcinome invasif", "composante infiltrante",
    "composante invasive", "foyer invasif", "foyer infiltrant", "contingent infiltrant", "invasion stromale",
)

# Breast pathology biomarkers ------------------------------------------------------------

_NOT_SPECIFIC = any_of("de type non spécifique")
# Histology types, in the order they are tested.
HISTOLOGY_TYPES = [
    ("NST", whole(
        "carcinome canalaire infiltrant", "carcinome canalaire invasif", "carcinome infiltrant nst",
        "carcinome mammaire infiltrant nst", "carcinome invasif nst", "carcinome infiltrant sans autre spécification", "cci",
    ) + "|" + stems("carcinome infiltrant") + rf"(?:\s+du\s+sein(?:\s+\w+)?)?\s+{_NOT_SPECIFIC}\b"),
    ("LOBULAR", whole(
        "carcinome lobulaire infiltrant", "carcinome lobulaire invasif", "lobulaire infiltrant", "lobulaire invasif", "cli"
    )),
    ("MUCINOUS", whole("mucineux", "colloïde")),
    ("TUBULAR", whole("tubuleux")),
    ("CRIBRIFORM", whole("cribriforme")),
    ("PAPILLARY", whole("papillaire")),
    ("MICROPAPILLARY", whole("micropapillaire")),
    ("METAPLASTIC", whole("métaplasique", "sarcomatoïde", "mésenchymateux", "sarcome")),
    ("APOCRINE", whole("apocrine")),
    ("NEUROENDOCRINE", whole("neuroendocrine")),
    ("OTHER_SPECIFIED", whole("adénoïde kystique", "sécrétoire", "médullaire")),
]
HISTOLOGY_IN_SITU = whole("carcinome in situ", "carcinome canalaire in situ", "carcinome lobulaire in situ", "ccis", "clis")
HISTOLOGY_INFILTRATING = whole("infiltrant", "invasif", "invasive")
HISTOLOGY_EXCLUSION = whole("absence de carcinome infiltrant", "ccis seul", "clis seul", "in situ pur")

_GRADE_NAMES = ["grade", *(f"grade {kind}" for kind in ("sbr", "histopronostique", "histologique", "tumoral")), "sbr", "elston ellis", "elston et ellis"]
SBR_GRADE = stems(*_GRADE_NAMES, "scarff bloom richardson") + r"\s*(?:de\s+)?(?:grade\s*)?(i{1,3}|[123])\b"
SBR_TRIPLE = stems(*_GRADE_NAMES) + r"[^\n\r()]{0,80}\(([123])\s*,\s*([123])\s*,\s*([123])\)"

_ER_NAMES = ["récepteur(s) œstrogène(s)", "récepteur(s) des œstrogène(s)", "récepteur(s) aux œstrogène(s)", "récepteur(s) estrogénique(s)"]
_PR_NAMES = ["récepteur(s) progestérone", "récepteur(s) de la progestérone", "récepteur(s) à la progestérone", "récepteur(s) progestéronique(s)"]
_ER_MARKER = rf"(?:{whole('re', 'er')}|{any_of(*_ER_NAMES)})"
_PR_MARKER = rf"(?:{whole('rp', 'pr')}|{any_of(*_PR_NAMES)})"
_PERCENT = r"\b(100|[1-9]?[0-9])\s*%"
_INTENSITY = stems("intensité") + r"\s*[:=]?\s*(0|\+{1,3}|faible|mod[ée]r[ée]e?|forte?|intense)"
ER_PERCENT, PR_PERCENT = (near(marker, 120, _PERCENT, shortest=True) for marker in (_ER_MARKER, _PR_MARKER))
ER_INTENSITY, PR_INTENSITY = (near(marker, 140, _INTENSITY, shortest=True) for marker in (_ER_MARKER, _PR_MARKER))


def _status(sign: str, word: str, short: list[str], names: list[str], *more: str) -> str:
    """A marker with a status: short names with a sign or the word, long names with the word."""
    return whole(*more, *(f"{s} {word}" for s in short), *(f"{n} {word}(s)" for n in names)) + rf"|\b(?:{'|'.join(short)})\{sign}\b"


_ER_SAID = ["récepteur(s) œstrogène(s)", "récepteur(s) aux œstrogène(s)"]
_PR_SAID = ["récepteur(s) progestérone", "récepteur(s) à la progestérone"]
ER_POSITIVE = _status("+", "positif", ["re", "er"], _ER_SAID, "hormonorécepteur positif")
ER_NEGATIVE = _status("-", "négatif", ["re", "er"], _ER_SAID)
PR_POSITIVE = _status("+", "positif", ["rp", "pr"], _PR_SAID)
PR_NEGATIVE = _status("-", "négatif", ["rp", "pr"], _PR_SAID)
HR_POSITIVE = _status("+", "positif", ["rh", "hr"], ["récepteur(s) hormonaux"], "hormonodépendant", "luminal")
HR_NEGATIVE = _status("-", "négatif", ["rh", "hr"], ["récepteur(s) hormonaux"], "non hormonodépendant")
TRIPLE_NEGATIVE = whole("triple négatif", "tnbc") + r"|\btriple-negative\b"
RECEPTOR_POSITIVE_FROM = 10

_HER2 = whole("her-2", "erbb2", "cerbb2") + r"|\bc-erbb2\b"
_HER2 = f"(?:{_HER2})"
_ISH = whole("ish", "fish", "cish", "sish", "hybridation in situ")
HER2_IHC = near(_HER2, 180, r"\b(?:score\s*)?(0\+?|[123]\+)", shortest=True)
HER2_POSITIVE = whole("her-2 positif", "her-2 amplifié", "surexpression her-2", "her-2 surexprimé") + r"|\bher[\s-]?2\+\b"
HER2_LOW = whole("her-2-low", "her-2 low", "her-2 faible") + rf"|\bher[\s-]?2\s+(?:1\+|2\+\s+{any_of('non amplifié')})\b"
HER2_NEGATIVE = whole("her-2 négatif", "her-2 non amplifié") + r"|\bher[\s-]?2-\b"
_HER2_ISH = _HER2 + r".{0,160}?" + _ISH + r".{0,160}?"
HER2_ISH_AMPLIFIED = _HER2_ISH + whole("amplifié", "amplification", "ratio amplifié", "positif")
HER2_ISH_NOT_AMPLIFIED = _HER2_ISH + whole("non amplifié", "absence d'amplification", "négatif")
HER2_ULTRALOW = whole(
    "ultralow", "marquage membranaire très faible", "marquage incomplet faible", "her-2 0 avec marquage faible"
) + r"|\bultra-low\b"
HER2_NULL = whole("her-2 0", "ihc 0", "absence totale de marquage", "aucun marquage membranaire", "her-2 nul")

PDL1_CPS = whole("pd-l1", "pd l1") + r".{0,120}?" + stems("cps", "combined positive score", "score combiné positif") + r"\s*[=:<>≥≤]?\s*([0-9]+)"
PDL1_POSITIVE_FROM = 10
