-- uses: events_of_new_matches, listed_match_objects
SELECT * FROM raw_event_docs
UNION ALL
SELECT * FROM events_of_new_matches SEMI JOIN listed_match_objects USING (match_id)
