SELECT c.*, claimant_group FROM silver_claims c JOIN ranked_members USING (beneficiario_id)
