"""Layouts of HL7 v2 segment tables and composite data types.

Names follow the public HL7 v2.5 field and component definitions. A field
entry is (column, field number, component or None, kind) where kind is
's' text, 'i' integer, 'n' number, 'ts' date/time and 'd' date. A segment
whose table is keyed by message and set id names its set-id field.
"""

from __future__ import annotations

# Segment tables keyed by message only.
MESSAGE_KEYED = ["MSH", "EVN", "PID", "PD1", "PV1", "PV2", "MRG", "SCH", "TXA"]
# Segment tables keyed by message and set id (the field holding it; None when the segment has none).
SET_KEYED = {
    "NK1": 1, "AL1": 1, "IAM": 1, "DG1": 1, "PR1": 1, "ORC": None, "OBR": 1, "OBX": 1,
    "NTE": 1, "SPM": 1, "IN1": 1, "GT1": 1, "FT1": 1, "RXA": 1,
}

SEGMENT_FIELDS: dict[str, list[tuple[str, int, int | None, str]]] = {
    "MSH": [
        ("sending_application", 3, 1, "s"), ("sending_facility", 4, 1, "s"),
        ("receiving_application", 5, 1, "s"), ("receiving_facility", 6, 1, "s"),
        ("message_datetime", 7, 1, "ts"), ("message_code", 9, 1, "s"), ("trigger_event", 9, 2, "s"),
        ("message_structure", 9, 3, "s"), ("message_control_id", 10, None, "s"),
        ("processing_id", 11, 1, "s"), ("version_id", 12, 1, "s"),
    ],
    "EVN": [
        ("event_type_code", 1, None, "s"), ("recorded_datetime", 2, 1, "ts"),
        ("planned_event_datetime", 3, 1, "ts"), ("event_reason_code", 4, 1, "s"),
        ("operator_id", 5, 1, "s"), ("event_occurred", 6, 1, "ts"),
    ],
    "PID": [
        ("set_id", 1, None, "i"), ("patient_id", 3, 1, "s"), ("assigning_authority", 3, 4, "s"),
        ("identifier_type_code", 3, 5, "s"), ("family_name", 5, 1, "s"), ("given_name", 5, 2, "s"),
        ("middle_name", 5, 3, "s"), ("name_prefix", 5, 5, "s"), ("birth_date", 7, 1, "d"),
        ("administrative_sex", 8, None, "s"), ("race", 10, 1, "s"), ("street_address", 11, 1, "s"),
        ("city", 11, 3, "s"), ("state_or_province", 11, 4, "s"), ("postal_code", 11, 5, "s"),
        ("country", 11, 6, "s"), ("marital_status", 16, 1, "s"), ("account_number", 18, 1, "s"),
        ("death_indicator", 30, None, "s"),
    ],
    "PD1": [
        ("living_dependency", 1, 1, "s"), ("living_arrangement", 2, 1, "s"),
        ("primary_facility", 3, 1, "s"), ("primary_care_provider", 4, 1, "s"),
        ("student_indicator", 5, 1, "s"), ("handicap", 6, 1, "s"), ("living_will", 7, 1, "s"),
        ("organ_donor", 8, 1, "s"),
    ],
    "PV1": [
        ("set_id", 1, None, "i"), ("patient_class", 2, 1, "s"), ("point_of_care", 3, 1, "s"),
        ("room", 3, 2, "s"), ("bed", 3, 3, "s"), ("facility", 3, 4, "s"), ("admission_type", 4, 1, "s"),
        ("attending_doctor_id", 7, 1, "s"), ("attending_doctor_family_name", 7, 2, "s"),
        ("attending_doctor_given_name", 7, 3, "s"), ("hospital_service", 10, 1, "s"),
        ("admit_source", 14, 1, "s"), ("visit_number", 19, 1, "s"),
        ("discharge_disposition", 36, 1, "s"), ("admit_datetime", 44, 1, "ts"),
        ("discharge_datetime", 45, 1, "ts"),
    ],
    "PV2": [
        ("prior_pending_location", 1, 1, "s"), ("accommodation_code", 2, 1, "s"),
        ("admit_reason", 3, 1, "s"), ("transfer_reason", 4, 1, "s"),
        ("expected_admit_datetime", 8, 1, "ts"), ("expected_discharge_datetime", 9, 1, "ts"),
        ("visit_description", 12, None, "s"),
    ],
    "MRG": [
        ("prior_patient_id", 1, 1, "s"), ("prior_alternate_patient_id", 2, 1, "s"),
        ("prior_patient_account_number", 3, 1, "s"), ("prior_visit_number", 5, 1, "s"),
        ("prior_patient_family_name", 7, 1, "s"), ("prior_patient_given_name", 7, 2, "s"),
    ],
    "SCH": [
        ("placer_appointment_id", 1, 1, "s"), ("filler_appointment_id", 2, 1, "s"),
        ("occurrence_number", 3, None, "i"), ("event_reason", 6, 1, "s"),
        ("appointment_reason", 7, 1, "s"), ("appointment_type", 8, 1, "s"),
        ("appointment_duration", 9, None, "n"), ("appointment_duration_units", 10, 1, "s"),
        ("filler_status_code", 25, 1, "s"),
    ],
    "TXA": [
        ("set_id", 1, None, "i"), ("document_type", 2, 1, "s"), ("document_content_presentation", 3, 1, "s"),
        ("activity_datetime", 4, 1, "ts"), ("primary_activity_provider", 5, 1, "s"),
        ("origination_datetime", 6, 1, "ts"), ("unique_document_number", 12, 1, "s"),
        ("parent_document_number", 13, 1, "s"), ("placer_order_number", 14, 1, "s"),
        ("unique_document_file_name", 16, None, "s"), ("document_completion_status", 17, 1, "s"),
        ("document_confidentiality_status", 18, 1, "s"), ("document_availability_status", 19, 1, "s"),
    ],
    "NK1": [
        ("set_id", 1, None, "i"), ("family_name", 2, 1, "s"), ("given_name", 2, 2, "s"),
        ("relationship", 3, 1, "s"), ("relationship_text", 3, 2, "s"), ("street_address", 4, 1, "s"),
        ("city", 4, 3, "s"), ("phone_number", 5, 1, "s"), ("contact_role", 7, 1, "s"),
    ],
    "AL1": [
        ("set_id", 1, None, "i"), ("allergen_type", 2, 1, "s"), ("allergen_code", 3, 1, "s"),
        ("allergen_text", 3, 2, "s"), ("allergen_coding_system", 3, 3, "s"), ("severity", 4, 1, "s"),
        ("reaction", 5, None, "s"), ("identification_date", 6, 1, "d"),
    ],
    "IAM": [
        ("set_id", 1, None, "i"), ("allergen_type", 2, 1, "s"), ("allergen_code", 3, 1, "s"),
        ("allergen_text", 3, 2, "s"), ("severity", 4, 1, "s"), ("reaction", 5, None, "s"),
        ("action_code", 6, 1, "s"), ("allergy_unique_identifier", 7, 1, "s"),
        ("action_reason", 8, None, "s"), ("sensitivity", 9, 1, "s"), ("onset_datetime", 11, 1, "ts"),
        ("reported_datetime", 13, 1, "ts"),
    ],
    "DG1": [
        ("set_id", 1, None, "i"), ("coding_method", 2, None, "s"), ("diagnosis_code", 3, 1, "s"),
        ("diagnosis_text", 3, 2, "s"), ("diagnosis_coding_system", 3, 3, "s"), ("description", 4, None, "s"),
        ("diagnosis_datetime", 5, 1, "ts"), ("diagnosis_type", 6, 1, "s"), ("diagnosis_priority", 15, None, "s"),
        ("diagnosing_clinician", 16, 1, "s"),
    ],
    "PR1": [
        ("set_id", 1, None, "i"), ("coding_method", 2, None, "s"), ("procedure_code", 3, 1, "s"),
        ("procedure_text", 3, 2, "s"), ("procedure_coding_system", 3, 3, "s"), ("description", 4, None, "s"),
        ("procedure_datetime", 5, 1, "ts"), ("functional_type", 6, 1, "s"), ("procedure_minutes", 7, None, "n"),
        ("anesthesiologist", 8, 1, "s"), ("surgeon", 11, 1, "s"), ("procedure_priority", 14, None, "s"),
    ],
    "ORC": [
        ("order_control", 1, None, "s"), ("placer_order_number", 2, 1, "s"), ("filler_order_number", 3, 1, "s"),
        ("placer_group_number", 4, 1, "s"), ("order_status", 5, None, "s"), ("response_flag", 6, None, "s"),
        ("transaction_datetime", 9, 1, "ts"), ("entered_by", 10, 1, "s"), ("ordering_provider", 12, 1, "s"),
        ("order_effective_datetime", 15, 1, "ts"),
    ],
    "OBR": [
        ("set_id", 1, None, "i"), ("placer_order_number", 2, 1, "s"), ("filler_order_number", 3, 1, "s"),
        ("universal_service_id", 4, 1, "s"), ("universal_service_text", 4, 2, "s"),
        ("universal_service_coding_system", 4, 3, "s"), ("priority", 5, None, "s"),
        ("requested_datetime", 6, 1, "ts"), ("observation_datetime", 7, 1, "ts"),
        ("observation_end_datetime", 8, 1, "ts"), ("specimen_received_datetime", 14, 1, "ts"),
        ("ordering_provider", 16, 1, "s"), ("results_status_change_datetime", 22, 1, "ts"),
        ("diagnostic_service_section", 24, None, "s"), ("result_status", 25, None, "s"),
    ],
    "OBX": [
        ("set_id", 1, None, "i"), ("value_type", 2, None, "s"), ("observation_code", 3, 1, "s"),
        ("observation_text", 3, 2, "s"), ("observation_coding_system", 3, 3, "s"),
        ("observation_sub_id", 4, None, "s"), ("observation_value", 5, None, "s"), ("units", 6, 1, "s"),
        ("reference_range", 7, None, "s"), ("abnormal_flags", 8, None, "s"), ("result_status", 11, None, "s"),
        ("observation_datetime", 14, 1, "ts"), ("producer_id", 15, 1, "s"), ("responsible_observer", 16, 1, "s"),
    ],
    "NTE": [
        ("set_id", 1, None, "i"), ("source_of_comment", 2, None, "s"), ("comment", 3, None, "s"),
        ("comment_type", 4, 1, "s"),
    ],
    "SPM": [
        ("set_id", 1, None, "i"), ("specimen_id", 2, 1, "s"), ("specimen_parent_id", 3, 1, "s"),
        ("specimen_type", 4, 1, "s"), ("specimen_type_text", 4, 2, "s"), ("specimen_type_coding_system", 4, 3, "s"),
        ("specimen_source_site", 8, 1, "s"), ("specimen_role", 11, 1, "s"), ("collection_datetime", 17, 1, "ts"),
        ("received_datetime", 18, 1, "ts"), ("specimen_availability", 20, None, "s"),
        ("specimen_reject_reason", 21, 1, "s"), ("specimen_condition", 24, 1, "s"),
    ],
    "IN1": [
        ("set_id", 1, None, "i"), ("insurance_plan_id", 2, 1, "s"), ("insurance_company_id", 3, 1, "s"),
        ("insurance_company_name", 4, 1, "s"), ("insurance_company_city", 5, 3, "s"), ("group_number", 8, None, "s"),
        ("group_name", 9, 1, "s"), ("plan_effective_date", 12, 1, "d"), ("plan_expiration_date", 13, 1, "d"),
        ("plan_type", 15, None, "s"), ("insured_family_name", 16, 1, "s"), ("insured_given_name", 16, 2, "s"),
        ("insured_relationship", 17, 1, "s"), ("policy_number", 36, None, "s"),
    ],
    "GT1": [
        ("set_id", 1, None, "i"), ("guarantor_number", 2, 1, "s"), ("guarantor_family_name", 3, 1, "s"),
        ("guarantor_given_name", 3, 2, "s"), ("guarantor_city", 5, 3, "s"), ("guarantor_home_phone", 6, 1, "s"),
        ("guarantor_birth_date", 8, 1, "d"), ("guarantor_sex", 9, None, "s"), ("guarantor_type", 10, None, "s"),
        ("guarantor_relationship", 11, 1, "s"),
    ],
    "FT1": [
        ("set_id", 1, None, "i"), ("transaction_id", 2, None, "s"), ("transaction_batch_id", 3, None, "s"),
        ("transaction_date", 4, 1, "ts"), ("transaction_posting_date", 5, 1, "ts"), ("transaction_type", 6, None, "s"),
        ("transaction_code", 7, 1, "s"), ("transaction_code_text", 7, 2, "s"), ("transaction_description", 8, None, "s"),
        ("transaction_quantity", 10, None, "n"), ("transaction_amount_extended", 11, 1, "n"),
        ("transaction_amount_unit", 12, 1, "n"), ("department_code", 13, 1, "s"), ("insurance_plan_id", 14, 1, "s"),
        ("diagnosis_code", 19, 1, "s"), ("performed_by", 20, 1, "s"), ("ordered_by", 21, 1, "s"),
        ("procedure_code", 25, 1, "s"),
    ],
    "RXA": [
        ("set_id", 1, None, "i"), ("administration_sub_id_counter", 2, None, "i"),
        ("start_datetime", 3, 1, "ts"), ("end_datetime", 4, 1, "ts"), ("administered_code", 5, 1, "s"),
        ("administered_text", 5, 2, "s"), ("administered_coding_system", 5, 3, "s"),
        ("administered_amount", 6, None, "n"), ("administered_units", 7, 1, "s"),
        ("administered_dosage_form", 8, 1, "s"), ("administering_provider", 10, 1, "s"),
        ("lot_number", 15, None, "s"), ("expiration_date", 16, 1, "ts"), ("manufacturer", 17, 1, "s"),
        ("completion_status", 20, None, "s"), ("action_code", 21, None, "s"),
    ],
}

# Components of composite data types, in order.
COMPOSITE_COMPONENTS: dict[str, list[str]] = {
    "CWE": ["identifier", "text", "name_of_coding_system", "alternate_identifier", "alternate_text",
            "name_of_alternate_coding_system", "coding_system_version_id", "alternate_coding_system_version_id",
            "original_text"],
    "HD": ["namespace_id", "universal_id", "universal_id_type"],
    "EI": ["entity_identifier", "namespace_id", "universal_id", "universal_id_type"],
    "EIP": ["placer_assigned_identifier", "filler_assigned_identifier"],
    "XPN": ["family_name", "given_name", "second_and_further_given_names", "suffix", "prefix", "degree",
            "name_type_code", "name_representation_code"],
    "XCN": ["id_number", "family_name", "given_name", "second_and_further_given_names", "suffix", "prefix",
            "degree", "source_table", "assigning_authority", "name_type_code"],
    "XON": ["organization_name", "organization_name_type_code", "id_number", "check_digit", "check_digit_scheme",
            "assigning_authority", "identifier_type_code", "assigning_facility", "name_representation_code",
            "organization_identifier"],
    "XAD": ["street_address", "other_designation", "city", "state_or_province", "zip_or_postal_code", "country",
            "address_type", "other_geographic_designation", "county_parish_code", "census_tract"],
    "XTN": ["telephone_number", "telecommunication_use_code", "telecommunication_equipment_type",
            "email_address", "country_code", "area_city_code", "local_number", "extension", "any_text"],
    "CX": ["id_number", "check_digit", "check_digit_scheme", "assigning_authority", "identifier_type_code",
           "assigning_facility", "effective_date", "expiration_date"],
    "PL": ["point_of_care", "room", "bed", "facility", "location_status", "person_location_type", "building",
           "floor", "location_description"],
    "CP": ["price", "price_type", "from_value", "to_value", "range_units", "range_type"],
    "CQ": ["quantity", "units"],
    "MO": ["quantity", "denomination"],
    "MOC": ["monetary_amount", "charge_code"],
    "PT": ["processing_id", "processing_mode"],
    "VID": ["version_id", "internationalization_code", "international_version_id"],
    "AUI": ["authorization_number", "date", "source"],
    "SPS": ["specimen_source_name_or_code", "additives", "specimen_collection_method", "body_site",
            "site_modifier", "collection_method_modifier_code", "specimen_role"],
    "DLN": ["license_number", "issuing_state_province_country", "expiration_date"],
    "DLD": ["discharge_to_location", "effective_date"],
    "FC": ["financial_class_code", "effective_date"],
    "TQ": ["quantity", "interval", "duration", "start_datetime", "end_datetime", "priority", "condition", "text",
           "conjunction", "order_sequencing", "occurrence_duration", "total_occurrences"],
    "JCC": ["job_code", "job_class", "job_description_text"],
    "PRL": ["parent_observation_identifier", "parent_observation_sub_identifier",
            "parent_observation_value_descriptor"],
    "NDL": ["name", "start_datetime", "end_datetime", "point_of_care", "room", "bed", "facility",
            "location_status", "patient_location_type", "building", "floor"],
    "OG": ["original_sub_identifier", "group", "sequence", "identifier"],
}

# Composite-typed fields decoded by the composites job: (segment, field, data type).
COMPOSITE_FIELDS = [
    ("MSH", 3, "HD"), ("MSH", 4, "HD"), ("MSH", 5, "HD"), ("MSH", 6, "HD"), ("MSH", 11, "PT"), ("MSH", 12, "VID"),
    ("PID", 3, "CX"), ("PID", 5, "XPN"), ("PID", 11, "XAD"), ("PID", 13, "XTN"),
    ("PV1", 3, "PL"), ("PV1", 7, "XCN"),
    ("NK1", 2, "XPN"), ("NK1", 3, "CWE"),
    ("AL1", 3, "CWE"), ("DG1", 3, "CWE"), ("PR1", 3, "CWE"),
    ("ORC", 2, "EI"), ("ORC", 3, "EI"), ("ORC", 12, "XCN"),
    ("OBR", 2, "EI"), ("OBR", 3, "EI"), ("OBR", 4, "CWE"),
    ("OBX", 3, "CWE"), ("OBX", 6, "CWE"),
    ("SPM", 2, "EIP"), ("SPM", 4, "CWE"),
    ("IN1", 3, "CX"), ("IN1", 4, "XON"), ("GT1", 3, "XPN"),
    ("FT1", 7, "CWE"), ("FT1", 11, "CP"), ("RXA", 5, "CWE"), ("RXA", 7, "CWE"),
    ("SCH", 1, "EI"), ("SCH", 2, "EI"), ("TXA", 12, "EI"),
]
