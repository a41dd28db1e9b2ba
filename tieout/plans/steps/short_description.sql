-- uses: short_names
SELECT security_id, description, short_name FROM securities JOIN short_names USING (security_id)
