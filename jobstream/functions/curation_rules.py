"""Pattern data of the table-side curation passes.

Each test is ``(column, pattern)``: the column matches the pattern with SQL
``ILIKE`` semantics ('%' any run, '_' one character, case ignored), so a NULL
column gives NULL and never fires on its own.  Lists keep the order in which
the passes were written; the order does not change results inside one list
because the tests are OR-ed.
"""

from __future__ import annotations

# First pass (organization names), one list per class in class order.
ORG_NAME_PASS = {
    "federal": [
        ("organization", "%department of%"),
        ("organization", "%u.s. %"),
        ("organization", "%us army%"),
        ("organization", "%us navy%"),
        ("organization", "%us air force%"),
        ("organization", "%federal bureau%"),
        ("organization", "%national%institute%"),
        ("organization", "%centers for disease%"),
        ("organization", "%social security%"),
        ("organization", "%veterans affairs%"),
        ("organization", "%dept of%"),
        ("organization", "%office of%management%"),
        ("title", "%federal%"),
        ("description", "%federal agency%"),
        ("description", "%federal government%"),
    ],
    "state": [
        ("organization", "state of %"),
        ("organization", "% state agency%"),
        ("organization", "% state department%"),
        ("organization", "commonwealth of %"),
        ("organization", "% state police%"),
        ("organization", "% state university%"),
        ("organization", "% state college%"),
        ("description", "%state government%"),
        ("description", "%state agency%"),
    ],
    "local": [
        ("organization", "city of %"),
        ("organization", "county of %"),
        ("organization", "town of %"),
        ("organization", "village of %"),
        ("organization", "% county %"),
        ("organization", "% city %"),
        ("organization", "% municipal%"),
        ("organization", "% metro %"),
        ("organization", "% district%"),
        ("organization", "% transit authority%"),
        ("organization", "% school district%"),
        ("description", "%local government%"),
        ("description", "%municipal government%"),
    ],
    "nonprofit": [
        ("organization", "%foundation%"),
        ("organization", "%institute%"),
        ("organization", "%association%"),
        ("organization", "%alliance%"),
        ("organization", "%coalition%"),
        ("organization", "%council%"),
        ("organization", "%nonprofit%"),
        ("organization", "%non-profit%"),
        ("organization", "%ngo%"),
        ("organization", "%fund%"),
        ("description", "%501(c)%"),
        ("description", "% nonprofit %"),
        ("description", "%non-profit organization%"),
    ],
}

# Large private brands deactivated in the first pass (organization ILIKE '%brand%').
PRIVATE_BRANDS = [
    "amazon", "google", "microsoft", "apple", "meta", "netflix", "uber", "lyft",
    "airbnb", "stripe", "salesforce", "oracle", "ibm", "accenture", "deloitte",
    "mckinsey", "bain", "bcg", "jpmorgan", "goldman sachs", "morgan stanley",
]
PRIVATE_BRAND_SOURCES = ["jooble", "adzuna", "findwork", "jobicy"]

# Second pass (descriptions), one list per class in class order.
DESCRIPTION_PASS = {
    "federal": [
        ("description", "%federal government%"),
        ("description", "%u.s. government%"),
        ("description", "%united states government%"),
        ("description", "%department of defense%"),
        ("description", "%department of state%"),
        ("description", "%department of justice%"),
        ("description", "%department of energy%"),
        ("description", "%department of health%"),
        ("description", "%department of labor%"),
        ("description", "%department of housing%"),
        ("description", "%department of treasury%"),
        ("description", "%department of commerce%"),
        ("description", "%department of interior%"),
        ("description", "%department of education%"),
        ("description", "%department of agriculture%"),
        ("description", "%department of homeland%"),
        ("description", "%federal bureau%"),
        ("description", "%federal agency%"),
        ("description", "%federal employee%"),
        ("description", "%general schedule%"),
        ("description", "% GS-% position%"),
        ("description", "%usajobs%"),
        ("description", "%opm.gov%"),
        ("description", "%competitive service%"),
        ("description", "%excepted service%"),
        ("title", "%federal%analyst%"),
        ("title", "%federal%officer%"),
        ("title", "%federal%specialist%"),
    ],
    "state": [
        ("description", "%state of illinois%"),
        ("description", "%state of new york%"),
        ("description", "%state of california%"),
        ("description", "%state of virginia%"),
        ("description", "%state of maryland%"),
        ("description", "%state of washington%"),
        ("description", "%state of texas%"),
        ("description", "%state of florida%"),
        ("description", "%state of georgia%"),
        ("description", "%state of ohio%"),
        ("description", "%state of michigan%"),
        ("description", "%state of pennsylvania%"),
        ("description", "%state of massachusetts%"),
        ("description", "%state of colorado%"),
        ("description", "%state of arizona%"),
        ("description", "%state of minnesota%"),
        ("description", "%state of north carolina%"),
        ("description", "%state employee%"),
        ("description", "%state civil service%"),
        ("description", "%state legislature%"),
        ("description", "%state capitol%"),
        ("description", "%governor%office%"),
        ("description", "%department of transportation%"),
        ("description", "%state board of%"),
        ("description", "%state commission%"),
        ("title", "%state policy%"),
        ("organization", "% state%"),
    ],
    "local": [
        ("description", "%city of chicago%"),
        ("description", "%city of new york%"),
        ("description", "%city of los angeles%"),
        ("description", "%city of houston%"),
        ("description", "%city of washington%"),
        ("description", "%city of boston%"),
        ("description", "%city of seattle%"),
        ("description", "%city of denver%"),
        ("description", "%city of atlanta%"),
        ("description", "%city of philadelphia%"),
        ("description", "%city of san francisco%"),
        ("description", "%city of dallas%"),
        ("description", "%city of austin%"),
        ("description", "%city of phoenix%"),
        ("description", "%city of miami%"),
        ("description", "%county government%"),
        ("description", "%county board%"),
        ("description", "%county commission%"),
        ("description", "%local government%"),
        ("description", "%public works%"),
        ("description", "%parks and recreation%"),
        ("description", "%city council%"),
        ("description", "%mayor%office%"),
        ("description", "%transit authority%"),
        ("description", "%port authority%"),
        ("description", "%housing authority%"),
        ("organization", "% county"),
        ("organization", "% county %"),
        ("organization", "%metropolitan%"),
        ("organization", "%transit%authority%"),
        ("organization", "%port authority%"),
        ("organization", "%housing authority%"),
        ("organization", "%water authority%"),
        ("organization", "%public works%"),
    ],
    "nonprofit": [
        ("description", "%nonprofit organization%"),
        ("description", "%non-profit organization%"),
        ("description", "%501(c)(3)%"),
        ("description", "%501c3%"),
        ("description", "%public interest%"),
        ("description", "%civil society%"),
        ("description", "%advocacy organization%"),
        ("description", "%mission-driven%"),
        ("description", "%mission driven%"),
        ("description", "%social impact%"),
        ("description", "%community organization%"),
        ("description", "%charitable organization%"),
        ("description", "%philanthropic%"),
        ("organization", "%center for%"),
        ("organization", "%institute for%"),
        ("organization", "%action network%"),
        ("organization", "%public interest%"),
    ],
}

UNLOCATED_SOURCES = ["jooble", "adzuna"]

# Keep tests of the no-signal pass over the five aggregator feeds.
NO_SIGNAL_SOURCES = ["jooble", "adzuna", "findwork", "jobicy", "google_jobs"]
NO_SIGNAL_KEEP = [
    ("title", "%government%"),
    ("title", "%public sector%"),
    ("title", "%public policy%"),
    ("title", "%public health%"),
    ("title", "%public administration%"),
    ("title", "%municipal%"),
    ("title", "%federal%"),
    ("title", "%nonprofit%"),
    ("title", "%non-profit%"),
    ("title", "%city of%"),
    ("title", "%county%"),
    ("title", "%state agency%"),
    ("title", "%legislature%"),
    ("title", "%legislative%"),
    ("title", "%policy analyst%"),
    ("title", "%policy advisor%"),
    ("title", "%policy director%"),
    ("title", "%policy manager%"),
    ("title", "%policy officer%"),
    ("title", "%civic%"),
    ("title", "%transit%"),
    ("title", "%housing authority%"),
    ("title", "%public works%"),
    ("description", "%government%"),
    ("description", "%public sector%"),
    ("description", "%federal agency%"),
    ("description", "%federal employee%"),
    ("description", "%state government%"),
    ("description", "%local government%"),
    ("description", "%city government%"),
    ("description", "%county government%"),
    ("description", "%nonprofit%"),
    ("description", "%non-profit%"),
    ("description", "%501(c)%"),
    ("description", "%public administration%"),
    ("description", "%public policy%"),
    ("description", "%public health%"),
    ("description", "%public interest%"),
    ("description", "%usajobs%"),
    ("description", "%general schedule%"),
    ("description", "% gs-%"),
    ("description", "%civil service%"),
    ("description", "%municipal%"),
    ("description", "%legislature%"),
    ("description", "%legislative%"),
    ("organization", "%department%"),
    ("organization", "%bureau%"),
    ("organization", "%commission%"),
    ("organization", "%authority%"),
    ("organization", "%agency%"),
    ("organization", "%foundation%"),
    ("organization", "%institute%"),
    ("organization", "%county%"),
    ("organization", "%city of%"),
]

# Local-government rescue: exact names, name prefixes, and a job board with local signals.
LOCAL_EXACT_NAMES = ["NYC Health", "NYC Jobs", "Baltimore City", "CUNY"]
LOCAL_NAME_PATTERNS = [
    "NYC%", "Baltimore City%", "CUNY%", "City University%", "DC Health%",
    "DC Government%", "DC Office%", "Chicago Department%", "Chicago Public%",
    "LA County%", "Los Angeles County%", "Los Angeles City%", "New York City%",
    "NYC Department%", "King County%", "Cook County%", "Montgomery County%",
    "Prince George%", "Arlington County%", "Fairfax County%", "San Francisco%City%",
    "GovernmentJobs.com",
]
LOCAL_BOARD_PATTERN = "%GovernmentJobs%"
LOCAL_BOARD_SIGNALS = [
    ("description", "%city%"),
    ("description", "%county%"),
    ("description", "%government%"),
    ("description", "%public sector%"),
]

# Private employers deactivated by exact, case-sensitive name.
NAMED_PRIVATE_ORGS = [
    "TravelNurseSource", "LocumJobsNetwork", "LocumJobsOnline", "CompHealth", "DocGo",
    "Allied Universal", "Allied Universal Inc", "Inter-Con Security",
    "EY", "Fidelity Investments", "Citigroup", "SMBC Group", "TD Bank", "Compass Inc",
    "ClearanceJobs", "Clearance Jobs", "Booz Allen Hamilton",
    "General Dynamics Information Technology", "Leidos", "AECOM", "Serco",
    "ProSidian Consulting", "Genesis10",
    "MedStar Health", "Optum", "Adventist HealthCare", "AMR",
    "Equity Lifestyle Properties", "InSite Real Estate LLC", "Headway",
    "DiversityJobs", "DiversityJobs Inc", "Confidential",
]

# Private-sector organization name patterns; security names have two exceptions.
PRIVATE_ORG_PATTERNS = [
    "%Travel Nurse%", "%TravelNurse%", "%Locum%", "%Staffing%", "%Recruiting%",
    "%Placement%", "%Talent%",
    "%Bank%", "%Financial%", "%Investment%", "%Capital%", "%Insurance%",
    "%Defense Contractor%", "%Government Solutions%", "%Government Services%",
    "%Health System%", "%Medical Center%", "%Hospital%", "%Healthcare%",
    "%Real Estate%", "%Properties%", "%Realty%",
]
SECURITY_PATTERN = "%Security%"
SECURITY_EXCEPTIONS = ["%Social Security%", "%Department of Homeland Security%"]
PRIVATE_PATTERN_PUBLIC_SIGNALS = [
    ("description", "%government%"),
    ("description", "%public sector%"),
    ("description", "%federal agency%"),
    ("description", "%state agency%"),
    ("description", "%city of%"),
    ("description", "%county%"),
    ("description", "%public health department%"),
    ("description", "%public hospital%"),
    ("description", "%veterans%"),
    ("description", "%usajobs%"),
]

# Keep tests for the older feeds that have no fetcher.
ARBEITNOW_KEEP = [
    ("title", "%government%"),
    ("title", "%public sector%"),
    ("title", "%public policy%"),
    ("title", "%federal%"),
    ("title", "%municipal%"),
    ("title", "%nonprofit%"),
    ("description", "%government%"),
    ("description", "%public sector%"),
    ("description", "%federal%"),
    ("description", "%city of%"),
    ("description", "%county%"),
    ("description", "%public health department%"),
]
THEMUSE_REMOTIVE_SOURCES = ["themuse", "remotive"]
THEMUSE_REMOTIVE_KEEP = [
    ("title", "%government%"),
    ("title", "%public sector%"),
    ("title", "%nonprofit%"),
    ("title", "%non-profit%"),
    ("description", "%government%"),
    ("description", "%nonprofit%"),
    ("description", "%501(c)%"),
    ("description", "%public health%"),
    ("description", "%federal agency%"),
]

# Final broad keep-list for jooble; adzuna's is the same without the two health terms.
JOOBLE_RESIDUE_KEEP = [
    ("title", "%government%"),
    ("title", "%public sector%"),
    ("title", "%public policy%"),
    ("title", "%public health%"),
    ("title", "%public administration%"),
    ("title", "%federal%"),
    ("title", "%municipal%"),
    ("title", "%nonprofit%"),
    ("title", "%non-profit%"),
    ("title", "%city of%"),
    ("title", "%county%"),
    ("title", "%state agency%"),
    ("title", "%legislature%"),
    ("title", "%legislative%"),
    ("title", "%policy analyst%"),
    ("title", "%policy advisor%"),
    ("title", "%policy director%"),
    ("title", "%policy manager%"),
    ("title", "%policy officer%"),
    ("title", "%civic%"),
    ("title", "%transit%"),
    ("title", "%public works%"),
    ("title", "%social worker%"),
    ("title", "%caseworker%"),
    ("description", "%government%"),
    ("description", "%public sector%"),
    ("description", "%federal agency%"),
    ("description", "%state government%"),
    ("description", "%local government%"),
    ("description", "%city government%"),
    ("description", "%county government%"),
    ("description", "%nonprofit%"),
    ("description", "%non-profit%"),
    ("description", "%501(c)%"),
    ("description", "%public administration%"),
    ("description", "%public policy%"),
    ("description", "%public health department%"),
    ("description", "%public interest%"),
    ("description", "%usajobs%"),
    ("description", "%general schedule%"),
    ("description", "% gs-%"),
    ("description", "%civil service%"),
    ("description", "%municipal%"),
    ("description", "%legislature%"),
    ("organization", "%department%"),
    ("organization", "%bureau%"),
    ("organization", "%commission%"),
    ("organization", "%authority%"),
    ("organization", "%county%"),
    ("organization", "%city of%"),
    ("organization", "%state of%"),
    ("organization", "%foundation%"),
    ("organization", "%institute%"),
    ("organization", "%university%"),
    ("organization", "%college%"),
    ("organization", "%school%"),
    ("organization", "%health%"),
    ("organization", "%hospital%"),
    ("organization", "%council%"),
    ("organization", "%coalition%"),
    ("organization", "%association%"),
    ("organization", "%nonprofit%"),
    ("organization", "%non-profit%"),
    ("organization", "%government%"),
    ("organization", "%agency%"),
    ("organization", "NYC%"),
    ("organization", "CUNY%"),
    ("organization", "%public%"),
]
ADZUNA_RESIDUE_KEEP = [
    t for t in JOOBLE_RESIDUE_KEEP
    if t not in (("organization", "%health%"), ("organization", "%hospital%"))
]

# Last pass over themuse, arbeitnow and google_jobs.
REMAINING_FEEDS_SOURCES = ["themuse", "arbeitnow", "google_jobs"]
REMAINING_FEEDS_KEEP = [
    ("description", "%government%"),
    ("description", "%public sector%"),
    ("description", "%nonprofit%"),
    ("description", "%501(c)%"),
    ("description", "%federal%"),
    ("description", "%municipal%"),
    ("organization", "%government%"),
    ("organization", "%public%"),
    ("organization", "%county%"),
    ("organization", "%city of%"),
    ("organization", "%nonprofit%"),
]

# Non-US cleanup: accepted country spellings and foreign city names (ILIKE '%name%').
US_COUNTRY_NAMES = ["US", "USA", "UNITED STATES", "UNITED STATES OF AMERICA"]
FOREIGN_CITIES = [
    "london", "manchester", "birmingham", "edinburgh", "glasgow",
    "toronto", "vancouver", "montreal", "ottawa", "calgary",
    "sydney", "melbourne", "brisbane",
    "berlin", "paris", "amsterdam", "dublin",
]

# Table-side sector rules: regular expressions on lower(title), in class order.
# Politics also tests lower(organization).
TABLE_SECTOR_PATTERNS = [
    ("politics", "(campaign|field organizer|canvass|voter registration|political director|advance staff|gotv|get out the vote|precinct captain|ballot initiative|political operative|political organizing)"),
    ("technology", "(software engineer|software developer|web developer|front.?end|back.?end|full.?stack|data scientist|data engineer|machine learning|cybersecurity|information security|it specialist|it manager|systems administrator|network admin|database admin|cloud engineer|devops|ux designer|product manager|digital service|technology officer|cto|cio|sre )"),
    ("public_health", "(epidemiologist|public health|health educator|health inspector|registered nurse|clinical nurse|nutritionist|mental health|behavioral health|substance abuse|disease investigator|medical officer|dental|physician|pharmacist|health analyst|health specialist)"),
    ("social_services", "(social worker|case manager|caseworker|child welfare|family services|benefits specialist|workforce development|navigator|housing specialist|youth worker|human services|community health worker|employment specialist|social services specialist|benefits counselor)"),
    ("education", "(teacher|librarian|curriculum|instruction specialist|school counselor|academic advisor|education coordinator|education specialist|training specialist|school psychologist|early childhood|special education|teaching assistant)"),
    ("environment", "(environmental|conservation|sustainability|natural resources|wildlife|forestry|parks ranger|climate|clean energy|water quality|urban planner|city planner|civil engineer|transportation planner|infrastructure|land management)"),
    ("legal", "(attorney|paralegal|legal counsel|compliance officer|inspector general|law clerk|judge|corrections officer|probation officer|parole officer|police officer|detective|deputy sheriff|border patrol|customs agent|us marshal|special agent|criminal investigator)"),
    ("finance", "(accountant|financial analyst|budget analyst|fiscal analyst|grants manager|procurement specialist|contracting officer|economist|revenue analyst|tax examiner|tax specialist|auditor|treasury|financial specialist|grants administrator)"),
    ("communications", "(communications specialist|communications director|public affairs|media relations|press secretary|content writer|editor|graphic designer|social media|outreach coordinator|public information officer|communications officer|digital communications)"),
    ("policy", "(policy analyst|policy advisor|legislative assistant|regulatory analyst|program analyst|research analyst|policy associate|policy specialist|policy coordinator|policy director|policy fellow|research associate|government relations|legislative liaison)"),
]
TABLE_POLITICS_ORG_PATTERN = "(democratic|republican|campaign committee|pac$| pac | dnc | rnc |political action|party committee)"

# Table-side entry-level rules.
TABLE_INTERN_PATTERN = "(intern|internship)"
TABLE_ENTRY_GRADE_PATTERN = "^GS-[4-9]$"
TABLE_SENIOR_GRADE_PATTERN = "^GS-(1[0-5])$"
TABLE_ENTRY_TITLE_PATTERN = "(entry.?level|entry level|junior |associate |trainee| i$| i | analyst i | specialist i |officer i |recent graduate|early career| fellow | fellowship |pathways|summer associate)"
TABLE_SENIOR_TITLE_PATTERN = "(senior |sr\\. | sr | director| manager|chief |vice president|executive director|principal |lead |head of |superintendent|commissioner|deputy director|managing director|president|deputy secretary)"
TABLE_ENTRY_SALARY_BELOW = 72000
TABLE_SENIOR_SALARY_ABOVE = 120000
