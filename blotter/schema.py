"""Column names and fixed labels of the complaint table."""

# The 24 complaint columns in export order, as they appear in the raw header.
COMPLAINT_COLUMNS = [
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm", "rpt_dt",
    "ky_cd", "ofns_desc", "pd_cd", "pd_desc", "crm_atpt_cptd_cd", "law_cat_cd",
    "juris_desc", "boro_nm", "addr_pct_cd", "loc_of_occur_desc", "prem_typ_desc", "parks_nm",
    "hadevelopt", "x_coord_cd", "y_coord_cd", "latitude", "longitude", "lat_lon",
]

# Cell verdicts of the column validators.
VALID = "VALID"
NULL = "NULL"
INVALID = "INVALID/OUTLIER"
