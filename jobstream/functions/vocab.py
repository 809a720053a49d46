"""Vocabularies the listing rules are made of.

Every list here is data: callers may pass their own lists to the operators
instead.  The values must stay exactly as written (spaces included) because the
classifiers match them as plain substrings without word boundaries.
"""

from __future__ import annotations

# Two-letter US state codes with their full names (50 states plus DC).
STATE_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware",
    "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia", "HI": "Hawaii",
    "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa",
    "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine",
    "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska",
    "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico",
    "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio",
    "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island",
    "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas",
    "UT": "Utah", "VT": "Vermont", "VA": "Virginia", "WA": "Washington",
    "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}

# States and remote work that the weekly digest covers.
PILOT_STATE_CODES = ["IL", "DC", "VA", "MD", "NY", "CA"]

# Employers dropped at ingest, compared with the lower-cased, stripped organization.
ORG_BLOCKLIST = [
    "travelnursesource", "locumjobsnetwork", "locumjobsonline", "comphealth",
    "docgo", "aya healthcare", "host healthcare", "lancesoft", "atlas medstaff",
    "ahs staffing", "onestaff medical", "talent4health", "care career",
    "malone healthcare",
    "allied universal", "allied universal inc", "inter-con security",
    "ey", "fidelity investments", "citigroup", "smbc group", "td bank",
    "goldman sachs", "morgan stanley", "jpmorgan", "blackrock", "kpmg",
    "pwc", "bcg", "mckinsey", "bain", "deloitte",
    "clearancejobs", "clearance jobs", "booz allen hamilton",
    "general dynamics information technology", "leidos", "aecom", "serco",
    "prosidian consulting", "genesis10", "koniag government services",
    "sosi", "venesco", "ripple effect", "alert it solutions",
    "medstar health", "optum", "adventist healthcare", "amr",
    "equity lifestyle properties", "insite real estate llc", "headway",
    "diversityjobs", "diversityjobs inc", "compass inc", "sunbit",
    "tylin", "congruex", "general motors",
]

# Terms that admit an aggregator posting at ingest (the public-sector gate).
PUBLIC_SECTOR_TERMS = [
    "government", "federal government", "federal agency", "federal employee",
    "u.s. department", "us department", "united states department",
    "department of ", "bureau of ", "office of ",
    "usajobs", "general schedule", "gs-", "competitive service",
    "state government", "state agency", "state of ", "commonwealth of ",
    "city of ", "county of ", "town of ", "village of ",
    "municipal", "public works", "transit authority", "school district",
    "nonprofit", "non-profit", "501(c)", "public interest", "civic",
    "public administration", "public policy", "public health", "public sector",
    "legislature", "legislative", "judicial", "city council", "county board",
]

# Ingest sector keywords, tested on the lower-cased title in this order.
SECTOR_KEYWORDS = {
    "politics": [
        "campaign ", "field organizer", "canvass", "voter registration",
        "political director", "advance staff", "gotv", "get out the vote",
        "precinct captain", "political operative", "political organizing",
        "ballot initiative",
    ],
    "technology": [
        "software engineer", "software developer", "web developer",
        "data scientist", "data engineer", "machine learning", "cybersecurity",
        "information security", "it specialist", "systems administrator",
        "network admin", "database admin", "cloud engineer", "devops",
        "ux designer", "product manager", "digital service", "technology officer",
    ],
    "social_services": [
        "social worker", "case manager", "caseworker", "child welfare",
        "family services", "benefits specialist", "workforce development",
        "navigator", "housing specialist", "youth worker", "human services",
        "community health worker", "employment specialist",
    ],
    "public_health": [
        "epidemiologist", "public health", "health educator", "health inspector",
        "registered nurse", "clinical nurse", "nutritionist", "mental health",
        "behavioral health", "substance abuse", "disease investigator",
        "medical officer", "health analyst",
    ],
    "education": [
        "teacher", "librarian", "curriculum", "instruction specialist",
        "school counselor", "academic advisor", "education coordinator",
        "education specialist", "training specialist", "school psychologist",
        "early childhood", "special education",
    ],
    "environment": [
        "environmental", "conservation", "sustainability", "natural resources",
        "wildlife", "forestry", "parks ranger", "climate", "clean energy",
        "water quality", "urban planner", "city planner", "civil engineer",
        "transportation planner", "land management",
    ],
    "legal": [
        "attorney", "paralegal", "legal counsel", "compliance officer",
        "inspector general", "law clerk", "judge", "corrections officer",
        "probation officer", "parole officer", "police officer", "detective",
        "deputy sheriff", "border patrol", "customs agent", "us marshal",
        "special agent", "criminal investigator",
    ],
    "finance": [
        "accountant", "financial analyst", "budget analyst", "fiscal analyst",
        "grants manager", "procurement specialist", "contracting officer",
        "economist", "revenue analyst", "tax examiner", "auditor", "treasury",
        "grants administrator",
    ],
    "communications": [
        "communications specialist", "communications director", "public affairs",
        "media relations", "press secretary", "content writer", "editor",
        "graphic designer", "social media", "outreach coordinator",
        "public information officer", "digital communications",
    ],
    "policy": [
        "policy analyst", "policy advisor", "legislative assistant",
        "regulatory analyst", "program analyst", "research analyst",
        "policy associate", "policy specialist", "policy coordinator",
        "policy director", "policy fellow", "research associate",
        "government relations", "legislative liaison",
    ],
}
SECTOR_ORDER = list(SECTOR_KEYWORDS)
DEFAULT_SECTOR = "government"

# Title words that signal an entry-level role at ingest.
ENTRY_LEVEL_TITLE_TERMS = [
    "entry level", "entry-level", "junior ", "associate ", "trainee", "intern",
    "assistant ", "coordinator", "analyst i", "specialist i", "officer i",
    "recent graduate", "early career", " fellow", "fellowship", "pathways",
    "summer associate",
]

# Title words that signal a senior role at ingest.
SENIOR_TITLE_TERMS = [
    "senior ", "sr. ", " sr ", "director", " manager", "chief ", "vice president",
    "executive director", "principal ", "lead ", "head of", "superintendent",
    "commissioner", "deputy director", "managing director", "president",
    "deputy secretary",
]

# Employer-type terms of the ingest classifier; the first class with a hit wins.
ORG_TYPE_TERMS = {
    "federal": [
        "federal", "u.s. department", "us department", "united states department",
        "usda", "doj", "dod", "irs", "fbi", "gsa", "epa", "fema", "hhs", "nih",
        "cdc", "nasa", "usaid", "cia", "nsa", "dhs", "dot", "hud", "sba", "va ",
        "veterans affairs", "social security", "office of management and budget",
        "office of personnel management", "general services", "u.s. army", "u.s. navy",
        "u.s. air force", "u.s. marine", "u.s. coast guard", "department of defense",
        "department of state", "department of justice", "department of energy",
        "department of health", "department of labor", "department of treasury",
        "department of commerce", "department of interior", "department of education",
        "department of agriculture", "department of homeland", "department of housing",
        "department of transportation", "usajobs", "opm.gov", "general schedule",
        "competitive service", "excepted service", "federal employee",
    ],
    "local": [
        "city of", "county of", "town of", "village of", "township", "municipal",
        "metro ", "metropolitan", "transit authority", "port authority",
        "housing authority", "water authority", "public works", "parks and recreation",
        "city council", "mayor", "alderman", "borough", "district of columbia",
        "school district", "unified school", "community college", "public library",
        " mta ", " cta ", " wmata ", " bart ", " septa ",
    ],
    "state": [
        "state of ", "state department", "state agency", "commonwealth of",
        "state legislature", "state capitol", "state board", "state commission",
        "state police", "state university", "state college", "governor",
        "lieutenant governor", "attorney general", "state treasurer",
        "state comptroller", "department of motor vehicles", "dmv",
    ],
    "nonprofit": [
        "nonprofit", "non-profit", "foundation", "ngo", "association", "charity",
        "501(c)", "501c3", "civil society", "advocacy", "mission-driven",
        "mission driven", "social impact", "philanthropic", "charitable",
        "public interest", "community organization", "think tank",
        "institute for", "center for", "action network", "policy center",
    ],
}
ORG_TYPE_ORDER = ["federal", "local", "state", "nonprofit"]

# Employer-type terms of the simpler sync profile (shorter lists, same order of classes).
BASIC_ORG_TYPE_TERMS = {
    "federal": [
        "federal", "u.s. department", "usda", "doj", "dod", "department of defense",
        "department of justice", "department of state", "irs", "fbi", "gsa", "epa",
        "fema", "hhs", "nih", "cdc", "nasa", "va hospital", "usaid",
    ],
    "local": ["city of", "county of", "town of", "village of", "borough of", "township", "municipal", "metro"],
    "state": ["state of", "state department", "state agency", "commonwealth of"],
    "nonprofit": ["nonprofit", "non-profit", "foundation", "ngo", "association", "charity"],
}

# Cross-source dedup priority of each feed; any other source ranks 99.
SOURCE_PRIORITY = {
    "usajobs": 1, "jooble": 2, "adzuna": 3, "google_jobs": 4,
    "findwork": 5, "jobicy": 6, "careerjet": 7,
}
DEFAULT_SOURCE_PRIORITY = 99

# Keywords that a digest function area searches for in titles.
AREA_KEYWORDS = {
    "policy": "policy", "operations": "operations", "technology": "technology",
    "comms": "communications", "finance": "budget", "legal": "attorney",
}

# Job-board employment type filter values and the stored variants each expands to.
EMPLOYMENT_TYPE_VARIANTS = {
    "full_time": ["full_time", "Full-time", "FULL_TIME", "full time"],
    "part_time": ["part_time", "Part-time", "Part-Time"],
    "internship": ["internship", "Internship"],
}

# Job-board fellowship title words.
FELLOWSHIP_TITLE_TERMS = ["fellow", "PMF"]
