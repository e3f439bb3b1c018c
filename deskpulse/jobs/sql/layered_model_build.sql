-- uses: layered_figures
SELECT
    * EXCLUDE (assignee_id, agent_name),
    row_number() OVER (ORDER BY week_start DESC NULLS LAST)::INTEGER AS position
FROM layered_figures
WHERE assignee_id IS NULL
