SELECT DISTINCT msisdn FROM allowlist_versions
WHERE version_time = (SELECT max(version_time) FROM allowlist_versions)
