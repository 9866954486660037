-- uses: team_form, form_after_load
SELECT 'added' AS change_type, * FROM (FROM form_after_load EXCEPT ALL FROM team_form)
UNION ALL
SELECT 'removed', * FROM (FROM team_form EXCEPT ALL FROM form_after_load)
