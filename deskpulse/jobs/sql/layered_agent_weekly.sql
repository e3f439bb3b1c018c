-- uses: layered_figures
SELECT
    * EXCLUDE (open_conversations),
    row_number() OVER (ORDER BY week_start DESC NULLS LAST, agent_name, assignee_id)::INTEGER AS position
FROM layered_figures
WHERE assignee_id IS NOT NULL
