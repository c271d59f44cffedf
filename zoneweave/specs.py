"""Column lists and field names shared by the jobs.

These describe the CRM entities as they are exported: which raw column becomes which
published column, which columns carry option codes, dates or referenced record ids,
and which columns may be published.
"""

# Raw project column -> published column name, in published order (42 columns).
PROJECT_COLUMNS = [
    ("dcp_name", "project_id"),
    ("dcp_projectname", "project_name"),
    ("dcp_projectid", "crm_project_id"),
    ("dcp_projectbrief", "project_brief"),
    ("dcp_visibility", "dcp_visibility"),
    ("dcp_leaddivision", "lead_division"),
    ("dcp_femafloodzonev", "fema_flood_zone_v"),
    ("dcp_femafloodzonecoastala", "fema_flood_zone_coastal"),
    ("dcp_wrpreviewrequired", "wrp_review_required"),
    ("dcp_currentzoningdistrict", "current_zoning_district"),
    ("dcp_proposedzoningdistrict", "proposed_zoning_district"),
    ("statuscode", "project_status"),
    ("dcp_publicstatus", "public_status"),
    ("dcp_ulurp_nonulurp", "ulurp_non"),
    ("dcp_actionnumbers", "actions"),
    ("dcp_ulurpnumbers", "ulurp_numbers"),
    ("dcp_ceqrtype", "ceqr_type"),
    ("dcp_ceqrnumber", "ceqr_number"),
    ("dcp_easeis", "eas_eis"),
    ("_dcp_leadagencyforenvreview_value", "ceqr_leadagency"),
    ("_dcp_applicant_customer_value", "primary_applicant"),
    ("dcp_applicanttype", "applicant_type"),
    ("dcp_borough", "borough"),
    ("dcp_validatedcommunitydistricts", "community_district"),
    ("dcp_citycouncildistrict", "cc_district"),
    ("dcp_femafloodzonea", "flood_zone_a"),
    ("dcp_femafloodzoneshadedx", "flood_zone_shadedx"),
    ("_dcp_currentmilestone_value", "current_milestone"),
    ("dcp_currentmilestoneactualstartdate", "current_milestone_date"),
    ("_dcp_currentenvironmentmilestone_value", "current_envmilestone"),
    ("dcp_currentenvmilestoneactualstartdate", "current_envmilestone_date"),
    ("dcp_applicationfileddate", "app_filed_date"),
    ("dcp_noticeddate", "noticed_date"),
    ("dcp_certifiedreferred", "certified_referred"),
    ("dcp_approvaldate", "approval_date"),
    ("dcp_projectcompleted", "completed_date"),
    ("dcp_createmodifymandatoryinclusionaryhousinga", "mih_flag"),
    ("dcp_createmodifymihareaoption1", "mih_option1"),
    ("dcp_createmodifymihareaoption2", "mih_option2"),
    ("dcp_createmodifymihareaworkforceoption", "mih_workforce"),
    ("dcp_createmodifymihareadeepaffordabilityoptio", "mih_deepaffordability"),
    ("dcp_mihmappedbutnotproposed", "mih_mapped_no_res"),
]

# All 47 raw project columns: the exported ones plus the system fields.
RAW_PROJECT_COLUMNS = (
    ["dcp_projectid", "dcp_name", "dcp_projectname", "dcp_projectbrief"]
    + [raw for raw, _ in PROJECT_COLUMNS[4:]]
    + ["createdon", "modifiedon", "versionnumber", "statecode", "timezoneruleversionnumber"]
)

# Published project column -> the option set that labels it (named after its raw column).
PROJECT_OPTION_COLUMNS = {
    "dcp_visibility": "dcp_visibility",
    "lead_division": "dcp_leaddivision",
    "project_status": "statuscode",
    "public_status": "dcp_publicstatus",
    "ulurp_non": "dcp_ulurp_nonulurp",
    "ceqr_type": "dcp_ceqrtype",
    "eas_eis": "dcp_easeis",
    "applicant_type": "dcp_applicanttype",
    "borough": "dcp_borough",
    "cc_district": "dcp_citycouncildistrict",
    "mih_mapped_no_res": "dcp_mihmappedbutnotproposed",
}

# Published project date columns, parsed from mixed-format text.
PROJECT_DATE_COLUMNS = [
    "current_milestone_date",
    "current_envmilestone_date",
    "app_filed_date",
    "noticed_date",
    "certified_referred",
    "approval_date",
    "completed_date",
]

# Published reference column -> raw column holding the referenced record id.
REFERENCE_FIELDS = {
    "primary_applicant": "_dcp_applicant_customer_value",
    "ceqr_leadagency": "_dcp_leadagencyforenvreview_value",
    "current_milestone": "_dcp_currentmilestone_value",
    "current_envmilestone": "_dcp_currentenvironmentmilestone_value",
}

# The only columns that reach the public project table; a new staged column stays internal.
PUBLIC_PROJECT_COLUMNS = [
    "project_id",
    "project_name",
    "project_brief",
    "dcp_visibility",
    "project_status",
    "public_status",
    "ulurp_non",
    "actions",
    "ulurp_numbers",
    "ceqr_type",
    "ceqr_number",
    "eas_eis",
    "ceqr_leadagency",
    "primary_applicant",
    "applicant_type",
    "borough",
    "community_district",
    "cc_district",
    "flood_zone_a",
    "flood_zone_shadedx",
    "current_milestone",
    "current_milestone_date",
    "current_envmilestone",
    "current_envmilestone_date",
    "app_filed_date",
    "noticed_date",
    "certified_referred",
    "approval_date",
    "completed_date",
    "mih_flag",
    "mih_option1",
    "mih_option2",
    "mih_workforce",
    "mih_deepaffordability",
    "mih_mapped_no_res",
]

# Visibility label of projects that may be published.
PUBLIC_VISIBILITY = "General Public"

# Milestone whose name is hidden from the public tables.
INTERNAL_MILESTONE = "MM - Project Readiness"

# Raw lot column -> published lot column and its type, in published order.
LOT_COLUMNS = [
    ("dcp_name", "project_id", "string"),
    ("dcp_bblnumber", "bbl", "integer"),
    ("dcp_validatedborough", "validated_borough", "code"),
    ("dcp_validatedblock", "validated_block", "integer"),
    ("dcp_validatedlot", "validated_lot", "integer"),
    ("dcp_bblvalidated", "validated", "boolean"),
    ("dcp_bblvalidateddate", "validated_date", "timestamp"),
    ("dcp_userinputborough", "unverified_borough", "code"),
    ("dcp_userinputblock", "unverified_block", "integer"),
    ("dcp_userinputlot", "unverified_lot", "integer"),
]

# Both lot borough columns are labelled by the project borough option set.
LOT_OPTION_COLUMNS = {
    "validated_borough": "dcp_borough",
    "unverified_borough": "dcp_borough",
}

# Number of leading lot-name characters compared with a project code.
LOT_CODE_PREFIX = 9

# Declared field list of the project-lot entity: (name, declared type).
PROJECT_LOT_DECLARED_FIELDS = [
    ("statecode", "INTEGER"),
    ("statuscode", "INTEGER"),
    ("createdon", "TIMESTAMP"),
    ("dcp_name", "STRING"),
    ("dcp_developmentsite", "BOOLEAN"),
    ("dcp_userinputborough", "FLOAT"),
    ("dcp_userinputlot", "INTEGER"),
    ("dcp_bblvalidateddate", "TIMESTAMP"),
    ("_ownerid_value", "STRING"),
    ("dcp_bblnumber", "INTEGER"),
    ("modifiedon", "TIMESTAMP"),
    ("dcp_userinputblock", "INTEGER"),
    ("versionnumber", "INTEGER"),
    ("timezoneruleversionnumber", "INTEGER"),
    ("dcp_validatedborough", "FLOAT"),
    ("_modifiedby_value", "STRING"),
    ("_dcp_project_value", "STRING"),
    ("dcp_bblvalidated", "BOOLEAN"),
    ("dcp_projectbblid", "STRING"),
    ("dcp_partiallot", "BOOLEAN"),
    ("dcp_validatedlot", "INTEGER"),
    ("dcp_validatedblock", "INTEGER"),
    ("_createdby_value", "STRING"),
    ("_owningbusinessunit_value", "STRING"),
    ("_owninguser_value", "STRING"),
    ("overriddencreatedon", "STRING"),
    ("importsequencenumber", "FLOAT"),
    ("dcp_responsewarning", "STRING"),
    ("_modifiedonbehalfby_value", "STRING"),
    ("dcp_bblgeometry", "STRING"),
    ("utcconversiontimezonecode", "STRING"),
    ("dcp_responseerror", "STRING"),
    ("_createdonbehalfby_value", "STRING"),
    ("dcp_dmsourceid", "STRING"),
    ("_owningteam_value", "STRING"),
]

# Declared types of the milestone fields that the duration report reads.
MILESTONE_FIELDS = [
    ("dcp_projectmilestoneid", "STRING"),
    ("dcp_name", "STRING"),
    ("versionnumber", "INTEGER"),
    ("dcp_actualstartdate", "TIMESTAMP"),
    ("dcp_actualenddate", "TIMESTAMP"),
    ("dcp_legalduration", "FLOAT"),
]

# The five entities exported without recoding.
PASSTHROUGH_ENTITIES = [
    "dcp_projectactions",
    "dcp_projectmilestones",
    "dcp_dcpprojectteams",
    "dcp_communityboarddispositions",
    "dcp_projectactionbbls",
]

# Declared types of the landed fields that are not text, by entity.
ENTITY_FIELD_TYPES = {
    "dcp_projectactions": [
        ("statuscode", "INTEGER"),
        ("dcp_isthistheleadaction", "FLOAT"),
        ("dcp_ulurpnonulurp", "FLOAT"),
        ("createdon", "TIMESTAMP"),
        ("modifiedon", "TIMESTAMP"),
    ],
    "dcp_projectmilestones": [
        ("versionnumber", "INTEGER"),
        ("statuscode", "INTEGER"),
        ("dcp_milestonetype", "INTEGER"),
        ("dcp_milestonesequence", "FLOAT"),
        ("dcp_remainingplanneddays", "FLOAT"),
        ("dcp_goalduration", "FLOAT"),
        ("dcp_legalduration", "FLOAT"),
        ("dcp_isadhocprojectmilestone", "BOOLEAN"),
        ("dcp_endofprecertification", "BOOLEAN"),
        ("dcp_actualstartdate", "TIMESTAMP"),
        ("dcp_actualenddate", "TIMESTAMP"),
        ("dcp_plannedstartdate", "TIMESTAMP"),
        ("dcp_plannedcompletiondate", "TIMESTAMP"),
        ("createdon", "TIMESTAMP"),
        ("modifiedon", "TIMESTAMP"),
    ],
    "dcp_dcpprojectteams": [
        ("dcp_projectrole", "INTEGER"),
        ("dcp_status", "FLOAT"),
        ("modifiedon", "TIMESTAMP"),
    ],
    "dcp_communityboarddispositions": [
        ("dcp_communityboardrecommendation", "FLOAT"),
        ("dcp_votinginfavorrecommendation", "FLOAT"),
        ("dcp_votingagainstrecommendation", "FLOAT"),
        ("dcp_visibility", "FLOAT"),
        ("dcp_dateofvote", "TIMESTAMP"),
        ("modifiedon", "TIMESTAMP"),
    ],
    "dcp_projectactionbbls": [("modifiedon", "TIMESTAMP")],
}

# Option metadata feeds, earliest first; a later definition of a field replaces an earlier one.
OPTION_FEED_ORDER = ["picklists", "statuses"]

# Map project columns: (published recoded column, map column).
MAP_PROJECT_COLUMNS = [
    ("project_id", "dcp_name"),
    ("crm_project_id", "project_id"),
    ("project_name", "project_name"),
    ("certified_referred", "project_certified_referred_date"),
    (None, "project_certified_referred_year"),
    ("applicant_type", "applicant_type"),
    ("ulurp_numbers", "ulurp_numbers"),
    ("ulurp_non", "ulurp_type"),
    ("ceqr_number", "ceqr_number"),
    ("ceqr_type", "ceqr_type"),
    ("project_status", "project_status"),
    ("public_status", "public_status"),
    ("actions", "action_codes"),
    ("lead_division", "lead_division"),
    ("fema_flood_zone_v", "fema_flood_zone_v"),
    ("fema_flood_zone_coastal", "fema_flood_zone_coastal"),
    ("wrp_review_required", "wrp_review_required"),
    ("current_zoning_district", "current_zoning_district"),
    ("proposed_zoning_district", "proposed_zoning_district"),
]

# Geometry sources of a map row.
SOURCE_AMENDMENT = "zoning map amendment"
SOURCE_LOTS = "pluto bbls"

# Mean earth radius in metres used for areas on the sphere.
EARTH_RADIUS_M = 6371008.8

# Raw project columns the map reads (its published columns, the record id and the version).
MAP_RAW_COLUMNS = list(dict.fromkeys(["dcp_projectid", "versionnumber"] + [
    raw for raw, out in PROJECT_COLUMNS if out in {src for src, _ in MAP_PROJECT_COLUMNS if src}
]))
