"""zoneweave: Spark jobs that publish land-use application records and map them.

Two families of jobs live here:

* the open-data export, which lands CRM extract pages, keeps the newest version of
  each record, turns option codes and referenced record ids into readable labels,
  parses dates and writes full and public CSV tiers and dated snapshots;
* the project map, which gives every project a geometry -- the dissolved shape of
  its zoning map amendments, or else the union of its tax lots as drawn in the
  parcel release of its referral year -- plus coverage summaries and data checks.

Every operator is a function from DataFrames to a DataFrame, so jobs compose with
``DataFrame.transform`` and Catalyst plans each job as a whole.
"""
