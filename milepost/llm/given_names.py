"""Common given names by script and customary gender.

The lists are manually curated. Names that occur more often as common words or place names, such as
Will, May or Paris, are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Replacement names are chosen from the same (script, gender) list as the original.
GIVEN_NAMES: GivenNames = {
    (
        "latin",
        "female",
    ): """
        Abigail Adriana Agata Agathe Agnes Agnieszka Aisha Akiko Alejandra Aleksandra Alessandra
        Alexandra Alice Alicia Alison Allison Alyssa Amanda Amelia Amina Amy Amélie Ana Ananya
        Anastasia Angela Angelika Anita Anja Anjali Ann Anna Anne Annette Annie Antonia Aoife Astrid
        Audrey Aurélie Ayesha Ayşe Barbara Beate Beatrice Beatriz Becky Bernadette Beth Bethany
        Betty Beverly Bianca Birgit Bonnie Brenda Brianna Bridget Brigitte Caitlin Camila Carla
        Carmen Carol Caroline Carolyn Carrie Cassandra Catalina Catherine Cathy Cecilia Chantal
        Charlotte Cheryl Chiara Chioma Chloe Chloé Christina Christine Cindy Claire Clara Claudia
        Colleen Connie Cristina Cynthia Cécile Céline Daniela Danielle Darlene Debbie Deborah Debra
        Deepika Delphine Denise Diana Diane Divya Dolores Donna Doris Dorota Dorothy Edith Edna
        Eileen Elaine Eleanor Elena Elif Elisa Elisabeth Elizabeth Elke Ellen Elsa Elżbieta Emilia
        Emily Emma Erica Erika Erin Esther Ethel Eva Evelyn Ewa Farah Fatima Fatma Fernanda Fiona
        Frances Francesca Françoise Freya Gabriela Gabrielle Gail Gemma Geraldine Gertrude Gina
        Giovanna Gisela Giulia Gladys Gloria Greta Gwendolyn Hailey Hanna Hannah Harriet Heather
        Heidi Heike Helen Helena Helga Hiroko Hélène Ines Ingrid Inés Irene Irina Isabel Isabella
        Isabelle Jacqueline Jane Janet Janice Jasmine Jeanette Jeanne Jenna Jennifer Jenny Jessica
        Jill Joan Joanna Joanne Johanna Josefa Josephine Joyce Juana Juanita Judith Judy Julia
        Juliana Julie Juliette Karen Karin Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy
        Katie Katrin Kavita Kayla Keiko Kerstin Khadija Kimberly Kristen Kristin Kristina Krystyna
        Lakshmi Larissa Laura Lauren Layla Leah Leila Lena Leticia Lillian Linda Lisa Lois Loretta
        Lori Lorraine Louise Lucia Lucille Lucy Lucía Luisa Lydia Madeleine Magdalena Manon Manuela
        Marcia Margaret Margarita Maria Mariam Mariana Marianne Marie Marilyn Marjorie Marlene Marta
        Martha Martina Martine Mary Maryam María Mathilde Maureen Małgorzata Megan Melanie Melinda
        Melissa Mia Michelle Mildred Miriam Molly Monica Monika Monique Nadia Nadine Nancy Naomi
        Natalia Natalie Natasha Nathalie Neha Ngozi Niamh Nicole Nina Nora Norma Olga Olivia Pamela
        Paola Patricia Paula Pauline Peggy Petra Phyllis Pilar Pooja Priscilla Priya Rachel Raquel
        Rebecca Regina Renata Renate Renee Rhonda Rita Roberta Rocío Rosa Rosemary Ruth Sabine
        Sabrina Sakura Sally Samantha Samira Sandra Sandrine Sara Sarah Sharon Sheila Shirley Silvia
        Siobhan Sofía Sonia Sophia Sophie Stacy Stefanie Stella Stephanie Stéphanie Sunita Susan
        Susana Susanne Suzanne Svetlana Sylvia Sylvie Tamara Tammy Tanya Tara Tatiana Teresa Thelma
        Theresa Tiffany Tina Ursula Valentina Valeria Valerie Valérie Vanessa Vera Veronica Vicki
        Victoria Vivian Véronique Wanda Wendy Ximena Yasmin Yoko Yolanda Yvette Yvonne Zahra Zainab
        Zeynep Zoe Zofia Élodie Émilie
    """.split(),
    (
        "latin",
        "male",
    ): """
        Aaron Abdul Abdullah Abraham Adam Adrian Ahmad Ahmed Ahmet Alain Alan Albert Alberto
        Alejandro Alessandro Alexander Alexandre Alfonso Alfred Alfredo Ali Amir Amit Anders Andreas
        Andrei Andrew Andrzej André Andrés Andy Angelo Anil Anthony Antoine Anton Antonio António
        Arjun Arnold Arthur Arturo Barry Ben Benjamin Benoît Bernard Bernd Billy Björn Bob Bobby
        Boris Bradley Brandon Brendan Brett Brian Bruce Bruno Bryan Caleb Calvin Carl Carlo Carlos
        Charles Chinedu Christoph Christophe Christopher Clarence Claudio Clifford Cody Colin Connor
        Craig Curtis César Daniel Danny Darrell Darren Dave David Deepak Dennis Derek Didier Diego
        Dieter Dirk Dmitri Dominic Donald Douglas Duncan Dustin Dylan Eddie Edgar Eduardo Edward
        Edwin Elijah Emeka Emil Emilio Emmanuel Emre Enrique Eric Erik Ernest Ernesto Ethan Eugene
        Evan Fabio Federico Felipe Felix Fernando Florian Francesco Francis Francisco Frank Franz
        François Fred Frederick Friedrich Frédéric Gabriel Gareth Gary Gavin Geoffrey Georg George
        Gerald Gerhard Gilbert Giorgio Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregory
        Grzegorz Guillaume Guillermo Gustavo Gérard Günter Hamza Hans Harold Harry Hassan Hector
        Heinrich Heinz Helmut Henri Henrik Henry Herbert Hiroshi Horst Howard Hugh Hugo Hussein Ian
        Ibrahim Ignacio Igor Imran Isaac Ismail Ivan Jack Jacob Jacques Jaime Jakub James Jared
        Jason Javier Jeff Jeffrey Jens Jeremy Jerome Jerry Jim Jimmy Joaquín Joe Joel Johan Johann
        Johannes John Johnny Jonas Jonathan Jorge Jose Josef Joseph Joshua José João Juan Julian
        Julien Julio Justin Jürgen Karim Karl Keith Kenji Kenneth Kevin Khalid Klaus Kofi Krzysztof
        Kurt Kwame Kyle Larry Lars Laurent Lawrence Leon Leonard Leonardo Liam Lloyd Lorenzo Louis
        Luca Lucas Luigi Luis Lukas Luke Mahmoud Malcolm Manfred Manuel Marc Marcel Marcin Marco
        Marcos Marcus Marek Mario Markus Martin Marvin Massimo Mateo Mathieu Matteo Matthew Matthias
        Maurice Mehmet Melvin Michael Michał Michel Miguel Mike Mikhail Mohamed Mohammad Mohammed
        Muhammad Mustafa Nathan Nathaniel Neil Nicholas Nicolas Nigel Nikolai Noah Oliver Olivier
        Omar Oscar Otto Owen Pablo Paolo Patrick Paul Paulo Pavel Paweł Pedro Peter Philip Philipp
        Philippe Phillip Pierre Pietro Piotr Rafael Rahul Rainer Rajesh Ralph Ramón Randall Ravi
        Raymond Raúl Ricardo Richard Robert Roberto Rodney Rodrigo Roger Roland Ronald Roy Rubén
        Russell Ryan Salvatore Samuel Sanjay Scott Sean Sebastian Sergei Sergio Seth Shane Shawn
        Simon Stanisław Stanley Stefan Stefano Stephen Steve Steven Stuart Stéphane Suresh Sven
        Sébastien Takashi Tariq Theodore Thierry Thomas Tim Timothy Tobias Todd Tom Tomasz Tommy
        Tomás Tony Travis Trevor Tyler Ulrich Uwe Vicente Victor Vijay Vikram Vincent Vincenzo
        Vladimir Víctor Walter Warren Wayne Werner Wesley Wilhelm William Wojciech Wolfgang Xavier
        Youssef Yusuf Yves Zachary Álvaro Éric Étienne Łukasz
    """.split(),
    (
        "latin",
        "either",
    ): """
        Alex Alexis Andrea Ariel Ashley Avery Bailey Blair Cameron Camille Casey Charlie Chris
        Claude Courtney Dana Deniz Dominique Emerson Finley Frankie Harper Hayden Jackie Jamie Jean
        Jesse Jessie Jody Kelly Kendall Kerry Kim Kiran Leslie Lindsay Logan Lynn Marion Morgan Noor
        Peyton Quinn Reese Riley Robin Rowan Sam Sasha Shannon Sidney Simone Skyler Taylor Terry
        Toni Tracy Yuki
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Александра Алина Алиса Алла Алёна Анастасия Анна Антонина Валентина Валерия Варвара Вероника
        Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина
        Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Наталия Наталья Нина Оксана
        Олена Ольга Полина Раиса Светлана Софья Тамара Татьяна Ульяна Юлия Яна
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Богдан Борис Вадим Валентин Валерий
        Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил
        Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита
        Николай Олег Олександр Павел Пётр Руслан Сергей Станислав Степан Тарас Тимофей Фёдор Юрий
        Ярослав
    """.split(),
    (
        "greek",
        "female",
    ): """
        Άννα Όλγα Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Βασιλική Δέσποινα Δήμητρα Ελένη
        Ευαγγελία Ευγενία Θεοδώρα Ιωάννα Καλλιόπη Κατερίνα Κωνσταντίνα Μαρία Μαργαρίτα Παναγιώτα
        Σοφία Σταυρούλα Φωτεινή Χριστίνα Χρυσούλα
    """.split(),
    (
        "greek",
        "male",
    ): """
        Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος
        Ευάγγελος Ηλίας Θανάσης Θεόδωρος Ιωάννης Κωνσταντίνος Κώστας Μανώλης Μιχάλης Νίκος Νικόλαος
        Πέτρος Παναγιώτης Παύλος Σπύρος Στέφανος Σταύρος Χρήστος
    """.split(),
}
