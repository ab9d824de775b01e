-- uses: payload_fields
SELECT * FROM payload_fields
