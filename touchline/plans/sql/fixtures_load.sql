SELECT * FROM fetched_fixtures
