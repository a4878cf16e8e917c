-- uses: current_applications, applicant_first_contact, recode_applicants
SELECT
    ies, date_trunc('month', registration_at)::DATE AS month, count(*) AS applications,
    count(*) FILTER (attempts > 0) AS dialed, count(first_answer_at) AS reached,
    count(*) FILTER (person_stage = 'enrolled') AS enrolled,
    count(first_answer_at) FILTER (person_stage = 'enrolled') AS enrolled_reached,
    enrolled / applications AS conversion
FROM current_applications JOIN applicant_first_contact USING (row_id) JOIN recode_applicants USING (row_id)
GROUP BY 1, 2
