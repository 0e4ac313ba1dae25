"""Rule vocabularies, points and thresholds used by the classifiers.

The lists below are data, not code: their order matters wherever a rule
says "first in list order".  They are kept together here so a rule set can
be swapped by passing another ``RuleSet`` to the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Role families in priority order, each with the title terms that select it
# (plain substring test on the lower-cased cleaned title).
ROLE_FAMILIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("backend", ("backend", "back end", "back-end", "server engineer", "api engineer", "api developer")),
    ("frontend", ("frontend", "front end", "front-end", "react", "javascript engineer", "typescript engineer", "web engineer")),
    ("fullstack", ("full stack", "fullstack", "full-stack", "product engineer")),
    ("mobile", ("mobile engineer", "mobile developer", "android", "ios", "flutter", "react native", "swift", "kotlin")),
    ("devops", ("devops", "cloud engineer", "platform engineer", "infrastructure engineer", "site reliability", "sre", "kubernetes", "terraform")),
    ("qa automation", ("qa automation", "automation engineer", "test automation", "sdet", "qa engineer", "quality engineer")),
    ("data engineering", ("data engineer", "analytics engineer", "data platform", "etl", "pipeline engineer")),
    ("ai ml", ("machine learning engineer", "ml engineer", "ai engineer", "llm engineer", "computer vision", "nlp engineer")),
    ("security engineering", ("application security engineer", "cloud security engineer", "product security engineer", "security engineer")),
    ("software", ("software engineer", "software developer", "python", "java developer", "java engineer", "node", "node.js", "php developer", "ruby", "rails", "golang", "go developer", "rust", "c++", "c#", ".net", "dotnet", "scala", "elixir", "application developer")),
    ("technical lead", ("technical lead", "tech lead", "lead software engineer", "lead developer", "staff engineer", "principal engineer")),
)

# Title terms of roles outside core engineering (substring test).
NON_CORE_TERMS: tuple[str, ...] = (
    "customer support engineer", "technical support engineer", "support engineer", "help desk", "it support",
    "solutions engineer", "solution engineer", "solutions architect", "sales engineer", "pre sales", "presales",
    "engineering manager", "director of engineering", "vp engineering", "head of engineering",
    "product manager", "project manager", "program manager", "scrum master", "business analyst",
    "data analyst", "ux designer", "ui designer", "graphic designer", "product designer",
    "recruiter", "talent acquisition", "intern", "student", "trainee", "apprentice", "werkstudent", "praktikum",
    "business developer", "marketing", "sales", "account executive", "operations", "finance", "legal", "hr", "human resources", "technical writer",
)

# Phrases that prove a role is open worldwide (word-bounded regexes, list order).
STRONG_GLOBAL_PATTERNS: tuple[str, ...] = (
    r"\bworldwide\b", r"\bwork from anywhere\b", r"\banywhere in the world\b",
    r"\bremote anywhere\b", r"\bglobal remote\b", r"\bglobally remote\b", r"\bremote globally\b",
    r"\bopen globally\b", r"\bopen to candidates worldwide\b", r"\bno location restriction\b",
    r"\blocation independent\b", r"\bglobally distributed\b", r"\bfully distributed\b",
    r"\bhire from anywhere\b", r"\ball countries\b", r"\bany country\b", r"\bopen to all locations\b",
    r"\bworking remotely from anywhere\b",
)

# Words that prove worldwide scope when they appear in the location field (substring, list order).
LOCATION_STRONG_WORDS: tuple[str, ...] = ("worldwide", "anywhere", "global", "remote anywhere", "work from anywhere")

# Weaker remote signals (word-bounded regexes, list order).
WEAK_REMOTE_PATTERNS: tuple[str, ...] = (
    r"\bremote\b", r"\bfully remote\b", r"\b100% remote\b", r"\bremote first\b", r"\bremote-first\b",
    r"\bdistributed\b", r"\basync\b", r"\bhome office\b", r"\bvirtual\b", r"\bflexible location\b",
)

# Hard restrictions by region, work permit, residency or office presence
# (word-bounded regexes, list order decides the evidence).
HARD_RESTRICTION_PATTERNS: tuple[str, ...] = (
    r"\bunited states only\b", r"\bus only\b", r"\busa only\b", r"\bus based only\b", r"\bus-based only\b",
    r"\bmust be in the us\b", r"\bmust be located in the us\b", r"\bmust reside in the us\b", r"\bus residents only\b",
    r"\bus citizen\b", r"\bus citizens only\b", r"\bremote\s*[-,(/]*\s*us\b", r"\bremote us only\b", r"\bnorth america only\b",
    r"\buk only\b", r"\buk-based only\b", r"\bunited kingdom only\b", r"\buk residents only\b", r"\bremote\s*[-,(/]*\s*uk\b",
    r"\bcanada only\b", r"\bcanada-based only\b", r"\bcanadian residents only\b", r"\bremote\s*[-,(/]*\s*canada\b",
    r"\beu only\b", r"\beurope only\b", r"\beuropean union only\b", r"\beu-based only\b", r"\bremote in europe\b", r"\bremote\s*[-,(/]*\s*europe\b",
    r"\bemea only\b", r"\bemea based\b", r"\bemea-only\b", r"\bapac only\b", r"\blatam only\b", r"\blatin america only\b", r"\bremote\s*[-,(/]*\s*latam\b",
    r"\baustralia only\b", r"\bnew zealand only\b", r"\bindia only\b", r"\bgermany only\b", r"\bfrance only\b", r"\bspain only\b", r"\bpoland only\b", r"\bportugal only\b", r"\bromania only\b", r"\bserbia only\b", r"\bukraine only\b",
    r"\bwork authorization required\b", r"\bauthorized to work in\b", r"\bmust be authorized to work\b", r"\blegally authorized to work\b", r"\bright to work in\b", r"\bwork permit required\b",
    r"\bno visa sponsorship\b", r"\bvisa sponsorship not available\b", r"\bvisa sponsorship is not available\b", r"\bnot able to sponsor\b", r"\bunable to sponsor\b", r"\bcannot sponsor\b", r"\bsponsorship not provided\b",
    r"\bmust have work authorization\b", r"\beligible to work in\b", r"\bmust be eligible to work in\b",
    r"\bmust be based in\b", r"\bmust live in\b", r"\bmust be located in\b", r"\bapplicants must be based in\b", r"\bapplicants must reside\b", r"\bmust reside in\b",
    r"\bmust be a citizen of\b", r"\bcitizenship required\b", r"\brestricted to residents of\b", r"\bonly open to residents\b", r"\bonly available in\b", r"\bhiring only in\b",
    r"\bhybrid\b", r"\bonsite\b", r"\bon-site\b", r"\boffice required\b", r"\bmust commute\b",
)

# Countries, regions and cities that restrict a location (whole word, list order).
RESTRICTED_PLACES: tuple[str, ...] = (
    "united states", "usa", "canada", "united kingdom", "uk", "germany", "france", "spain", "poland", "portugal",
    "romania", "serbia", "ukraine", "india", "australia", "new zealand", "europe", "emea", "apac", "latam",
    "brazil", "mexico", "argentina", "colombia", "chile", "ireland", "netherlands", "sweden", "norway", "denmark", "finland",
    "singapore", "berlin", "london", "new york", "san francisco", "toronto", "austin", "dublin", "bengaluru", "bangalore",
)

# Staffing-agency terms and firm names (substring test on the company).
AGENCY_TERMS: tuple[str, ...] = (
    "recruitment", "recruiting", "staffing", "headhunt", "placement agency", "talent marketplace", "talent solutions",
    "talent group", "talent agency", "hiring agency", "it staffing", "tech staffing", "staff augmentation", "body shop",
    "manpower", "randstad", "adecco", "hays", "michael page", "robert half", "kelly services", "insight global",
    "teksystems", "tek systems", "modis", "cybercoders", "cooper lomaz", "spectrum it", "lorien", "direct sourcing", "wing assistant",
)

# Anonymous-employer terms (substring test on the company).
ANONYMOUS_TERMS: tuple[str, ...] = ("confidential", "undisclosed", "anonymous", "our client", "private client")

# Timezone-friendly phrases (substring test, list order).
TIMEZONE_PHRASES: tuple[str, ...] = (
    "async", "asynchronous", "flexible hours", "work your own hours", "timezone flexible", "distributed team", "remote-first", "remote first",
)

# Technology terms detected as whole words in the description.
TECH_TERMS: tuple[str, ...] = (
    "python", "javascript", "typescript", "react", "node", "node.js", "java", "php", "ruby", "rails", "golang", "go",
    "rust", "kotlin", "swift", "flutter", "aws", "gcp", "azure", "kubernetes", "docker", "terraform", "postgres",
    "postgresql", "mysql", "mongodb", "redis", "graphql", "rest api", "microservice", "ci/cd", "kafka", "spark", "llm",
    "machine learning", "ai", "data pipeline",
)

# Headquarters countries of the target market (exact, case-sensitive).
TARGET_MARKETS: tuple[str, ...] = (
    "United States", "USA", "Canada", "United Kingdom", "UK", "Ireland", "Australia",
    "New Zealand", "Singapore", "Netherlands", "Germany", "Switzerland", "Sweden",
    "Norway", "Denmark", "Finland", "UAE", "United Arab Emirates",
)

# Headcount buckets: strict (full points), secondary (some points), excluded (gated out).
STRICT_HEADCOUNT: tuple[str, ...] = ("10 to 50", "51 to 100", "101 to 200")
SECONDARY_HEADCOUNT: tuple[str, ...] = ("201 to 500", "unknown")
EXCLUDED_HEADCOUNT: tuple[str, ...] = ("1 to 9", "501 plus")

# Seniority rules: first rule whose terms are contained in the title wins.
SENIORITY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("principal", ("principal",)),
    ("staff", ("staff",)),
    ("lead", ("lead", "tech lead", "technical lead")),
    ("senior", ("senior", "sr.", "sr ")),
    ("reject", ("junior", "jr.", "intern", "trainee")),
)
DEFAULT_SENIORITY = "mid_or_unspecified"

# Legal-form words dropped from company keys; level and remote words dropped from title keys.
COMPANY_KEY_STOPWORDS: tuple[str, ...] = ("inc", "llc", "ltd", "limited", "gmbh", "bv", "pty", "co", "company", "corp", "corporation")
TITLE_KEY_STOPWORDS: tuple[str, ...] = ("senior", "sr", "lead", "principal", "staff", "junior", "jr", "mid", "remote", "worldwide", "global", "ii", "iii", "iv")

# Output labels.
TIER_A = "A_STRICT"
TIER_B = "B_VOLUME"
TIER_DROP = "DROP"
NO_RESTRICTION = "no country restriction found"
NO_REMOTE_PROOF = "no global remote proof"
PROVEN = "proven_worldwide"
WEAK = "weak_remote"
UNKNOWN_LOCATION = "reject_unknown_location"
REJECT = "reject"

# Character budgets of the text scans.
RESTRICTION_BUDGET = 3500
REMOTE_BUDGET = 4000
TIMEZONE_BUDGET = 3000
TECH_BUDGET = 5000
SUMMARY_CHARS = 220
EVIDENCE_CHARS = 120
MAX_TECH_TAGS = 12

# Gate thresholds.
MAX_AGE_DAYS = 30
TRUSTED_ATS = 9
TRUSTED_BOARD = 6
MIN_TRUST = 5
TIER_A_SCORE = 80
TIER_B_SCORE = 72
SCORE_CAP = 100
UNDATED_AGE = 999

# Age bands: (max days, points).
AGE_POINTS: tuple[tuple[int, int], ...] = ((7, 10), (14, 7), (21, 5), (30, 2))


@dataclass(frozen=True)
class RuleSet:
    """All vocabularies and thresholds in one value, passed to the operators."""

    role_families: tuple = ROLE_FAMILIES
    non_core_terms: tuple = NON_CORE_TERMS
    strong_global_patterns: tuple = STRONG_GLOBAL_PATTERNS
    location_strong_words: tuple = LOCATION_STRONG_WORDS
    weak_remote_patterns: tuple = WEAK_REMOTE_PATTERNS
    hard_restriction_patterns: tuple = HARD_RESTRICTION_PATTERNS
    restricted_places: tuple = RESTRICTED_PLACES
    agency_terms: tuple = AGENCY_TERMS
    anonymous_terms: tuple = ANONYMOUS_TERMS
    timezone_phrases: tuple = TIMEZONE_PHRASES
    tech_terms: tuple = TECH_TERMS
    target_markets: tuple = TARGET_MARKETS
    strict_headcount: tuple = STRICT_HEADCOUNT
    secondary_headcount: tuple = SECONDARY_HEADCOUNT
    excluded_headcount: tuple = EXCLUDED_HEADCOUNT
    seniority_rules: tuple = SENIORITY_RULES
    age_points: tuple = AGE_POINTS
    extra: dict = field(default_factory=dict)


DEFAULT_RULES = RuleSet()
